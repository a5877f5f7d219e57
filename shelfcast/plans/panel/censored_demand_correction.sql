-- Sales raised to an estimate on censored days. The estimate is the exact fraction units / days.
WITH days AS (
    SELECT date, store_id, product_id, coalesce(quantity_sold, 0)::BIGINT AS q,
           if(closing_stock = 0 OR opening_stock::BIGINT + received_stock - q <= 0, 1, 0)
               AS is_censored,
           if(is_censored = 0, q, NULL) AS seen
    FROM ledger_audit LEFT JOIN daily_sales_rollup USING (date, store_id, product_id)
), estimated AS (
    SELECT *, CASE
        WHEN is_censored = 0 THEN {source: 'observed', units: q, days: 1}
        WHEN count(seen) OVER weekday > 0
            THEN {source: 'weekday', units: sum(seen) OVER weekday, days: count(seen) OVER weekday}
        WHEN count(seen) OVER earlier > 0
            THEN {source: 'series', units: sum(seen) OVER earlier, days: count(seen) OVER earlier}
        WHEN count(seen) OVER product > 0
            THEN {source: 'product', units: (2 * median(seen) OVER product)::BIGINT, days: 2}
        ELSE {source: 'none', units: q, days: 1}
    END AS estimate
    FROM days
    WINDOW weekday AS (PARTITION BY store_id, product_id, isodow(date) ORDER BY date
                       ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
           earlier AS (PARTITION BY store_id, product_id ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           product AS (PARTITION BY product_id)
), divided AS (
    SELECT *, 100 * estimate.units // estimate.days AS cents,
           2 * (100 * estimate.units % estimate.days) - estimate.days AS past_half
    FROM estimated
)
SELECT date, store_id, product_id, q::DOUBLE AS quantity_sold, is_censored,
       greatest(q, (cents + (past_half > 0 OR (past_half = 0 AND cents % 2 = 1))::INT) / 100)
           AS corrected_demand,
       estimate.source AS estimate_source
FROM divided
