-- Today's orders from last week's mean demand and the segment's service level.
WITH today AS (
    SELECT store_id, product_id, closing_stock, lead_days,
           coalesce(rolling_mean_7,
               if(category IS NULL, NULL, avg(corrected_demand) OVER (PARTITION BY category))
           ) AS daily_demand,
           coalesce(rolling_std_7, median(rolling_std_7) OVER (), 0) AS spread
    FROM feature_table_build QUALIFY date = max(date) OVER ()
), service_levels(segment, z_score) AS (
    VALUES ('AX', 2.33), ('AY', 2.17), ('AZ', 2.05), ('BX', 1.75), ('BY', 1.65), ('BZ', 1.48),
           ('CX', 1.28), ('CY', 1.15), ('CZ', 1.04)
)
SELECT store_id, product_id, segment AS abc_xyz, z_score::DOUBLE AS z_score,
       closing_stock AS current_stock,
       round_even(round(7 * daily_demand, 6), 0)::BIGINT AS forecast_7day,
       round_even(round(z_score * spread * sqrt(if(lead_days >= 0, lead_days, NULL)), 6), 0)::BIGINT
           AS safety_stock,
       forecast_7day + safety_stock AS recommended_stock,
       if(recommended_stock < current_stock, 0, recommended_stock - current_stock) AS reorder_qty
FROM today
LEFT JOIN abc_xyz_segments AS segments USING (product_id)
JOIN service_levels ON segment = coalesce(segments.abc_xyz, 'CZ')
WHERE daily_demand IS NOT NULL
