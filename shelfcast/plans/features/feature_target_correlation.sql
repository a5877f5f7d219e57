-- The 15 columns that correlate most with the target.
WITH correlations AS (
    SELECT feature, count(*) AS n_pairs, corr(value, target) AS correlation
    FROM feature_values
    WHERE feature <> 'next_7_day_demand' AND value IS NOT NULL AND target IS NOT NULL
    GROUP BY feature HAVING min(value) < max(value) AND min(target) < max(target)
)
SELECT feature,
       (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature))::INT AS place,
       n_pairs, correlation, abs(correlation) > 0.95 AS is_suspicious
FROM correlations QUALIFY place <= 15
