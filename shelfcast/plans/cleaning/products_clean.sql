-- One row per trimmed product id, with its category in the clean spelling.
SELECT strip(product_id) AS product_id, spellings.category,
       strip(sub_category) AS sub_category, strip(brand) AS brand,
       mrp, cost_price, shelf_life_days, strip(supplier_id) AS supplier_id
FROM products AS listed
LEFT JOIN category_spellings AS spellings ON spelling = listed.category
QUALIFY row_number() OVER (PARTITION BY strip(listed.product_id) ORDER BY listed.product_id) = 1
