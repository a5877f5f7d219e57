-- The digest of the six standing analyses.
SELECT 'pareto' AS analysis, category AS subject, '' AS detail, cum_pct AS figure
FROM category_revenue_pareto
UNION ALL SELECT 'store_trend', store_id, week_start::VARCHAR, revenue FROM store_weekly_revenue
UNION ALL SELECT 'promo_lift', category, '', lift_pct FROM promo_lift_by_category
UNION ALL SELECT 'weekend_lift', category, '', lift_pct FROM weekend_lift_by_category
UNION ALL SELECT 'volatility', product_id, side, cv_demand FROM volatility_extremes
UNION ALL SELECT 'stockouts', store_id, category, stockout_pct FROM stockout_heatmap
