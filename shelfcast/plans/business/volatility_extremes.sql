-- The most erratic and the steadiest products.
SELECT side,
       (row_number() OVER (
           PARTITION BY side ORDER BY if(side = 'volatile', -cv_demand, cv_demand), product_id
       ))::INT AS place,
       product_id, category, cv_demand, xyz_class
FROM (SELECT *, unnest(['volatile', 'stable']) AS side FROM abc_xyz_segments)
WHERE cv_demand IS NOT NULL QUALIFY place <= if(side = 'volatile', 15, 10)
