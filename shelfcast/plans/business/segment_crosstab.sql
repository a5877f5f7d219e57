-- Products and revenue per pair of classes, with margins.
SELECT a AS abc_class, x AS xyz_class, count(product_id) AS n_products,
       coalesce(sum(s.total_rev), 0) AS total_rev
FROM (SELECT a, unnest(['X', 'Y', 'Z', 'All']) AS x FROM unnest(['A', 'B', 'C', 'All']) AS t(a))
LEFT JOIN abc_xyz_segments AS s ON a IN (s.abc_class, 'All') AND x IN (s.xyz_class, 'All')
GROUP BY a, x
