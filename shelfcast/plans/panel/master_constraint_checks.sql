-- The violations of each of the panel's rules.
WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) - count(DISTINCT (date, store_id, product_id)) AS unique_key,
           count(*) - (SELECT count(*) FROM master_table_build WHERE COLUMNS(*) IS NOT NULL)
               AS complete,
           count(*) FILTER (revenue < 0) AS revenue_not_negative,
           count(*) FILTER (quantity_sold < 0) AS quantity_not_negative,
           count(*) FILTER (closing_stock < 0) AS closing_not_negative,
           count(*) FILTER (corrected_demand < quantity_sold) AS corrected_covers_sold,
           count(*) FILTER (avg_discount_pct < 0 OR avg_discount_pct > 100) AS discount_in_range
    FROM master_table_build
)
SELECT check_name, n_rows, n_violations, n_violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_violations)
