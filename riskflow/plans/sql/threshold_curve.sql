SELECT model_version, threshold, tp, fp, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(frauds, 0), 0) AS recall, coalesce(fp / nullif(non_frauds, 0), 0) AS fpr
FROM score_curve
