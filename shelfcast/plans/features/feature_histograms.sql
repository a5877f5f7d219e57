-- Fifty equal bins for each of eight features.
WITH ranges AS (
    SELECT feature, min(value) AS min_value, max(value) AS max_value
    FROM feature_values
    WHERE value IS NOT NULL AND feature IN ('lag_1', 'lag_7', 'lag_14', 'rolling_mean_7',
        'rolling_mean_14', 'rolling_std_7', 'days_of_inventory', 'price_change')
    GROUP BY feature
), binned AS (
    SELECT feature, value, if(min_value = max_value, 0,
        least(floor(50 * (value - min_value) / (max_value - min_value) + 1e-9), 49))::INT AS bin
    FROM feature_values JOIN ranges USING (feature) WHERE value IS NOT NULL
)
SELECT feature, bin, min_value, max_value, count(value) AS n_rows
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
