-- Each categorical input's position among its sorted values on the train rows.
WITH levels AS (
    SELECT list_sort(list_distinct(list(DISTINCT store_type))) AS store_types,
           list_sort(list_distinct(list(DISTINCT category))) AS categories,
           list_sort(list_distinct(list(DISTINCT brand))) AS brands,
           list_sort(list_distinct(list(DISTINCT abc_class))) AS abc_classes,
           list_sort(list_distinct(list(DISTINCT xyz_class))) AS xyz_classes
    FROM segmented_features WHERE split_name = 'train'
)
SELECT *,
    coalesce(list_position((SELECT store_types FROM levels), store_type), 0) - 1 AS store_type_enc,
    coalesce(list_position((SELECT categories FROM levels), category), 0) - 1 AS category_enc,
    coalesce(list_position((SELECT brands FROM levels), brand), 0) - 1 AS brand_enc,
    coalesce(list_position((SELECT abc_classes FROM levels), abc_class), 0) - 1 AS abc_class_enc,
    coalesce(list_position((SELECT xyz_classes FROM levels), xyz_class), 0) - 1 AS xyz_class_enc
FROM segmented_features
