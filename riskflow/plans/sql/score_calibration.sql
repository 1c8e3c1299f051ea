SELECT model_version, least(9, floor(10 * probability))::INTEGER AS score_bin,
       count(*) AS row_count, count(*) FILTER (fraud) AS fraud_count,
       avg(probability) AS mean_probability, fraud_count / row_count AS fraud_rate
FROM judged_scores
GROUP BY model_version, score_bin
