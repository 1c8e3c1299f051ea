WITH outcomes AS (
    SELECT transaction_id, scored_at,
           first(is_fraud ORDER BY known_at DESC, verdict_id DESC) AS outcome,
           max(known_at) AS outcome_known_at,
           min(is_fraud) < max(is_fraud) AS overturned
    FROM (SELECT DISTINCT transaction_id, scored_at FROM score_log) JOIN fraud_verdicts USING (transaction_id)
    WHERE transaction_id <> '' AND is_fraud IN (0, 1)
      AND abs(epoch_us(known_at) - epoch_us(scored_at)) <= 336 * 3600000000
    GROUP BY ALL
)
SELECT transaction_id, model_version, scored_at, probability, outcome, outcome_known_at,
       coalesce(overturned, false) AS overturned
FROM score_log LEFT JOIN outcomes USING (transaction_id, scored_at)
