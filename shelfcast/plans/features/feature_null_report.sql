-- The engineered columns that have nulls.
SELECT feature, count(*) - count(value) AS n_null, 100 * n_null / count(*) AS null_pct
FROM feature_values
WHERE feature IN ('day_of_week', 'weekend_flag', 'month', 'week_no', 'festival_flag', 'lag_1',
                  'lag_7', 'lag_14', 'rolling_mean_7', 'rolling_mean_14', 'rolling_std_7',
                  'days_of_inventory', 'inventory_to_demand_ratio', 'reorder_gap',
                  'price_change', 'discount_pct', 'next_7_day_demand')
GROUP BY feature HAVING n_null > 0
