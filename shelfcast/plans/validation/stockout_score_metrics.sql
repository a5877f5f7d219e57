-- The confusion counts at 0.5, and the ROC area from the negatives below each positive.
WITH compared AS (
    SELECT *, (SELECT coalesce(sum(negatives), 0) FROM holdout_scores AS other
               WHERE other.risk_score < own.risk_score) AS negatives_below
    FROM holdout_scores AS own
)
SELECT coalesce(sum(positives) FILTER (risk_score >= 0.5), 0)::BIGINT AS tp,
       coalesce(sum(negatives) FILTER (risk_score >= 0.5), 0)::BIGINT AS fp,
       coalesce(sum(positives) FILTER (risk_score < 0.5), 0)::BIGINT AS fn,
       coalesce(sum(negatives) FILTER (risk_score < 0.5), 0)::BIGINT AS tn,
       (tp + tn) / greatest(tp + fp + fn + tn, 1) AS test_accuracy,
       tp / greatest(tp + fp, 1) AS test_precision, tp / greatest(tp + fn, 1) AS test_recall,
       if(tp = 0, 0, 2 / (1 / test_precision + 1 / test_recall)) AS test_f1,
       sum(positives * (negatives_below + negatives / 2)) / nullif((tp + fn) * (fp + tn), 0)
           AS test_roc_auc
FROM compared
