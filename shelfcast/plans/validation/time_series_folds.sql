-- Five expanding folds over the train dates.
WITH train AS (
    SELECT date FROM holdout_split WHERE split_name = 'train'
), calendar AS (
    SELECT list(DISTINCT date ORDER BY date) AS dates, len(dates) AS n, n // 6 AS s FROM train
), blocks AS (
    SELECT k::INT AS fold, dates[n - (6 - k) * s + 1] AS valid_start,
           dates[n - (5 - k) * s] AS valid_end
    FROM (SELECT *, unnest(range(1, 6)) AS k FROM calendar WHERE s > 0)
)
SELECT fold, (SELECT max(date) FROM train WHERE date < valid_start - 7) AS train_end,
       valid_start, valid_end,
       (SELECT count(*) FROM train WHERE date < valid_start - 7) AS n_train,
       (SELECT count(*) FROM train WHERE date BETWEEN valid_start AND valid_end) AS n_valid
FROM blocks
