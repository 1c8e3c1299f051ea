WITH counts AS (
    SELECT model_version,
           count(*) FILTER (alert AND fraud) AS tp, count(*) FILTER (alert AND NOT fraud) AS fp,
           count(*) FILTER (NOT alert AND fraud) AS fn, count(*) FILTER (NOT alert AND NOT fraud) AS tn,
           avg(-ln(greatest(CASE WHEN fraud THEN probability ELSE 1 - probability END, 1e-15))) AS log_loss
    FROM judged_scores
    GROUP BY model_version
), steps AS (
    SELECT model_version,
           (fp - lag(fp, 1, 0) OVER downwards) / non_frauds * (tp + lag(tp, 1, 0) OVER downwards) / frauds / 2 AS roc,
           (tp - lag(tp, 1, 0) OVER downwards) / frauds
               * (tp / (tp + fp) + coalesce(lag(tp / (tp + fp)) OVER downwards, tp / (tp + fp))) / 2 AS pr
    FROM score_curve
    WHERE frauds > 0 AND non_frauds > 0
    WINDOW downwards AS (PARTITION BY model_version ORDER BY threshold DESC)
)
SELECT model_version, tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, auroc, auprc, log_loss
FROM counts
LEFT JOIN (SELECT model_version, sum(roc) AS auroc, sum(pr) AS auprc FROM steps GROUP BY ALL) USING (model_version)
