-- Units sold by promotion status and by store type.
SELECT dimension, group_value, count(*) AS n_rows, avg(quantity_sold) AS mean_sold,
       stddev_samp(quantity_sold) AS std_sold, median(quantity_sold) AS median_sold
FROM (
    SELECT quantity_sold, unnest(['promotion_flag', 'store_type']) AS dimension,
           unnest([promotion_flag::VARCHAR, store_type]) AS group_value
    FROM master_table_build
)
WHERE group_value IS NOT NULL GROUP BY ALL
