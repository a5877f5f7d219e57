-- Retail figures per store and category, per store and for the chain.
WITH days AS (
    SELECT * REPLACE (coalesce(category, 'UNKNOWN') AS category),
           date = (SELECT max(date) FROM inventory) AS is_today,
           unnest(['store_category', 'store', 'chain']) AS grain
    FROM master_table_build
)
SELECT grain, if(grain = 'chain', 'ALL', store_id) AS store_id,
       if(grain = 'store_category', category, 'ALL') AS category,
       sum(revenue) AS revenue, sum(quantity_sold) AS units_sold,
       avg(stockout_flag) AS stockout_rate,
       coalesce(sum((corrected_demand - quantity_sold) * avg_selling_price), 0) AS lost_sales,
       coalesce(sum(closing_stock * cost_price) FILTER (is_today), 0) AS inventory_value,
       coalesce(sum(closing_stock) FILTER (is_today), 0)
           / nullif(units_sold / count(DISTINCT date), 0) AS days_of_inventory,
       coalesce(sum(quantity_sold * cost_price), 0)
           / nullif(sum(closing_stock * cost_price) / count(DISTINCT date), 0) AS turnover,
       100 * (avg(quantity_sold) FILTER (promotion_flag = 1)
              / nullif(avg(quantity_sold) FILTER (promotion_flag = 0), 0) - 1) AS promo_lift_pct
FROM days GROUP BY 1, 2, 3
