WITH scores AS (
    SELECT *, timezone('UTC', scored_at)::DATE AS score_date, probability > 0.5 AS alert,
           least(9, floor(10 * probability)) AS bin
    FROM score_log
    WHERE probability IS NOT NULL
), baseline AS (
    SELECT model_version, bin, count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS b
    FROM (SELECT * FROM scores QUALIFY score_date - min(score_date) OVER (PARTITION BY model_version) < 7)
    GROUP BY model_version, bin
), shares AS (
    SELECT model_version, score_date, bin, count(*) / sum(count(*)) OVER (PARTITION BY model_version, score_date) AS d
    FROM scores
    GROUP BY model_version, score_date, bin
), stability AS (
    SELECT model_version, score_date,
           sum((greatest(d, 0.0001) - greatest(b, 0.0001)) * ln(greatest(d, 0.0001) / greatest(b, 0.0001))) AS score_psi
    FROM (SELECT DISTINCT model_version, score_date, unnest(range(10)) AS bin FROM shares)
    LEFT JOIN shares USING (model_version, score_date, bin)
    LEFT JOIN baseline USING (model_version, bin)
    GROUP BY model_version, score_date
)
SELECT model_version, score_date, count(*) AS scored_rows, avg(alert::INTEGER) AS alert_rate,
       count(*) FILTER (alert AND is_fraud = 1) AS tp, count(*) FILTER (alert AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT alert AND is_fraud = 1) AS fn, count(*) FILTER (NOT alert AND is_fraud = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, score_psi
FROM scores JOIN stability USING (model_version, score_date)
GROUP BY model_version, score_date, score_psi
