-- Each model's cumulative class counts at every distinct score, highest first.
SELECT model_version, probability AS threshold,
       (sum(sum(is_fraud)) OVER downwards)::BIGINT AS tp,
       (sum(sum(1 - is_fraud)) OVER downwards)::BIGINT AS fp,
       (sum(sum(is_fraud)) OVER model)::BIGINT AS frauds,
       (sum(sum(1 - is_fraud)) OVER model)::BIGINT AS non_frauds
FROM score_log
WHERE probability IS NOT NULL AND is_fraud IN (0, 1)
GROUP BY model_version, probability
WINDOW model AS (PARTITION BY model_version), downwards AS (PARTITION BY model_version ORDER BY probability DESC)
