-- Each spelling of a category, its clean form, and the number of products that use it.
SELECT category AS spelling,
       CASE regexp_replace(lower(category), '[^a-z]', '', 'g')
           WHEN 'dairy' THEN 'Dairy'
           WHEN 'beverages' THEN 'Beverages'
           WHEN 'snacks' THEN 'Snacks'
           WHEN 'personalcare' THEN 'Personal Care'
           WHEN 'household' THEN 'Household'
           WHEN 'frozen' THEN 'Frozen'
           ELSE array_to_string(list_transform(letters, lambda letter, i: CASE
               WHEN i > 1 AND regexp_matches(letters[i - 1], '\p{L}') THEN lower(letter)
               ELSE upper(letter)
           END), '')
       END AS category,
       n_products
FROM (
    SELECT category, string_split(strip(category), '') AS letters, count(*) AS n_products
    FROM products WHERE category IS NOT NULL GROUP BY category
)
