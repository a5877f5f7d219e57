-- Health scores at the default target turnover.
SELECT grain, store_id, stockout_rate, lost_sales / nullif(revenue, 0) AS lost_share, turnover,
       20::DOUBLE AS target_turnover,
       if(turnover IS NULL, NULL, least(greatest(turnover / target_turnover, 0), 1))
           AS turnover_norm,
       100 * (0.4 * (1 - stockout_rate) + 0.35 * (1 - lost_share) + 0.25 * turnover_norm)
           AS health_score,
       CASE WHEN health_score < 60 THEN 'red' WHEN health_score > 80 THEN 'green'
            WHEN health_score IS NOT NULL THEN 'amber' END AS band
FROM kpi_rollup WHERE grain <> 'store_category'
