-- The logged predictions that have both a score and a known outcome.
SELECT *, probability > 0.5 AS alert, is_fraud = 1 AS fraud
FROM score_log
WHERE probability IS NOT NULL AND is_fraud IN (0, 1)
