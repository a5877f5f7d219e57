-- One row per trimmed store id.
SELECT strip(store_id) AS store_id, strip(city) AS city, strip(store_type) AS store_type,
       floor_area_sqft, avg_daily_customers, strip(region) AS region
FROM stores
QUALIFY row_number() OVER (PARTITION BY strip(stores.store_id) ORDER BY stores.store_id) = 1
