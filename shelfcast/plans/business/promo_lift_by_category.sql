-- Mean units sold on and off promotion.
SELECT category, count(*) FILTER (promotion_flag = 0) AS n_base,
       count(*) FILTER (promotion_flag = 1) AS n_promo,
       avg(quantity_sold) FILTER (promotion_flag = 0) AS mean_base,
       avg(quantity_sold) FILTER (promotion_flag = 1) AS mean_promo,
       100 * (mean_promo - mean_base) / nullif(mean_base, 0) AS lift_pct
FROM master_table_build WHERE category IS NOT NULL GROUP BY category
