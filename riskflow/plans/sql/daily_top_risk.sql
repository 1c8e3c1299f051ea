SELECT model_version, score_date,
       (row_number() OVER (PARTITION BY model_version, score_date ORDER BY best DESC, transaction_id))::INTEGER
           AS risk_rank,
       transaction_id, best AS probability
FROM (
    SELECT model_version, timezone('UTC', scored_at)::DATE AS score_date, transaction_id, max(probability) AS best
    FROM score_log
    WHERE transaction_id IS NOT NULL AND probability IS NOT NULL
    GROUP BY ALL
)
QUALIFY risk_rank <= 20
