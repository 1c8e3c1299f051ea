WITH counts AS (
    SELECT model_version, threshold_percent,
           count(*) FILTER (flagged AND fraud) AS tp, count(*) FILTER (flagged AND NOT fraud) AS fp,
           count(*) FILTER (NOT flagged AND fraud) AS fn, count(*) FILTER (NOT flagged AND NOT fraud) AS tn
    FROM (
        SELECT *, probability >= threshold_percent / 100 AS flagged
        FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_percent FROM judged_scores)
    )
    GROUP BY ALL
), rated AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM counts
)
SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold_percent DESC) = 1 AS is_best
FROM rated
