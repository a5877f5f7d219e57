-- Precision, recall and F1 with each distinct score as the threshold.
WITH curve AS (
    SELECT row_number() OVER downwards AS place, risk_score AS threshold,
           (sum(positives) OVER downwards)::BIGINT AS tp,
           (sum(negatives) OVER downwards)::BIGINT AS fp,
           (sum(positives) OVER () - tp)::BIGINT AS fn,
           tp / greatest(tp + fp, 1) AS test_precision, tp / greatest(tp + fn, 1) AS test_recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS test_f1
    FROM holdout_scores WINDOW downwards AS (ORDER BY risk_score DESC)
)
SELECT *, row_number() OVER (ORDER BY test_f1 DESC, place) = 1 AS is_best FROM curve
