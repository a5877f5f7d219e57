-- Categories by revenue, with cumulative shares.
WITH totals AS (
    SELECT category, sum(revenue) AS revenue
    FROM master_table_build WHERE category IS NOT NULL GROUP BY ALL
)
SELECT category, (row_number() OVER ranking)::INT AS place, revenue,
       100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
       100 * sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cum_pct
FROM totals WINDOW ranking AS (ORDER BY round(revenue, 2) DESC, category)
