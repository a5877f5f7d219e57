-- Every numeric value of the feature table, nulls included, beside its row's target.
SELECT * FROM (
    SELECT next_7_day_demand AS target,
           COLUMNS(* EXCLUDE (date, store_id, product_id, city, store_type, region,
                              category, sub_category, brand, supplier_id))::DOUBLE
    FROM feature_table_build
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
