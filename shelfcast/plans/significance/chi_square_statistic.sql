-- The 2 x 2 table of promotions and stock-outs, and its chi-square summed cell by cell.
WITH cells AS (
    SELECT count(*) FILTER (promotion_flag = 0 AND stockout_flag = 0) AS a,
           count(*) FILTER (promotion_flag = 0 AND stockout_flag = 1) AS b,
           count(*) FILTER (promotion_flag = 1 AND stockout_flag = 0) AS c,
           count(*) FILTER (promotion_flag = 1 AND stockout_flag = 1) AS d
    FROM master_table_build
), expectations AS (
    SELECT *, [a, b, c, d] AS observed,
           [margins / nullif(a + b + c + d, 0) FOR margins IN
               [(a + b) * (a + c), (a + b) * (b + d), (c + d) * (a + c), (c + d) * (b + d)]
           ] AS expected
    FROM cells
)
SELECT a AS n_base_in, b AS n_base_out, c AS n_promo_in, d AS n_promo_out,
       b / nullif(a + b, 0) AS base_rate, d / nullif(c + d, 0) AS promo_rate,
       d * a / nullif(c * b, 0) AS odds_ratio,
       if(list_min(expected) > 0, list_sum([
           greatest(abs(observed[i] - expected[i]) - 0.5, 0) ** 2 / expected[i] FOR i IN range(1, 5)
       ]), NULL) AS chi_square
FROM expectations
