WITH classes AS (
    SELECT model_version, class::VARCHAR AS report_row,
           coalesce(avg((is_fraud = class)::INTEGER) FILTER (alert::INTEGER = class), 0) AS p,
           coalesce(avg((alert::INTEGER = class)::INTEGER) FILTER (is_fraud = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (is_fraud = class) AS n,
           avg((alert = fraud)::INTEGER) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged_scores)
    GROUP BY model_version, class
)
SELECT model_version, report_row, p AS precision, r AS recall, f AS f1, n AS support, accuracy FROM classes
UNION ALL
SELECT model_version, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
