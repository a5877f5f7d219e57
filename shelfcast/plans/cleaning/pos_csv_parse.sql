-- Till export lines as typed sales, or with the first thing that is wrong with them.
WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){11}') AS has_shape,
           list_transform(
               list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)),
               lambda field: nullif(strip(field), '')) AS f
    FROM pos_csv_lines WHERE line_no <> 1 AND strip(line) <> ''
), screened AS (
    SELECT file_name, line_no, CASE
        WHEN NOT has_shape THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') OR f[2] LIKE '0000%'
             OR (f[2] IS NOT NULL AND try_cast(f[2] AS DATE) IS NULL) THEN 'bad_date'
        WHEN list_bool_or([NOT regexp_full_match(n, '-?\d+') OR try_cast(n AS INT) IS NULL
                           FOR n IN [f[5], f[8], f[11]] IF n IS NOT NULL])
             OR list_bool_or([NOT regexp_full_match(n, '-?\d+(\.\d+)?') FOR n IN [f[6], f[7]]])
             THEN 'bad_number'
        ELSE 'ok'
    END AS status, if(status = 'ok', f, NULL) AS sale
    FROM split
)
SELECT file_name, line_no, status, sale[1] AS transaction_id, sale[2]::DATE AS date,
       sale[3] AS store_id, sale[4] AS product_id, sale[5]::INT AS quantity,
       sale[6]::DOUBLE AS selling_price, sale[7]::DOUBLE AS discount_pct,
       sale[8]::INT AS promotion_flag, sale[9] AS customer_id, sale[10] AS payment_mode,
       sale[11]::INT AS hour
FROM screened
