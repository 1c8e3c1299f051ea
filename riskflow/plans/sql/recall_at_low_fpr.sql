SELECT model_version, per_mille / 1000 AS max_fpr, CASE WHEN allowed THEN threshold END AS threshold,
       c.tp * allowed::INTEGER AS tp, c.fp * allowed::INTEGER AS fp,
       coalesce(c.tp * allowed::INTEGER / nullif(frauds, 0), 0) AS recall,
       coalesce(c.fp * allowed::INTEGER / nullif(non_frauds, 0), 0) AS fpr
FROM (
    SELECT *, tp > 0 AND fp * 1000 <= per_mille * non_frauds AS allowed
    FROM (SELECT *, unnest([1, 5, 10]) AS per_mille FROM score_curve)
) c
QUALIFY row_number() OVER (PARTITION BY model_version, per_mille ORDER BY allowed DESC, c.tp DESC, c.threshold DESC) = 1
