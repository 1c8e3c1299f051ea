WITH means AS (
    SELECT *, avg(cents) OVER (PARTITION BY user_id) AS overall,
           avg(cents) FILTER (micros IS NOT NULL) OVER (
               PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM dated_payments
)
SELECT transaction_id, user_id, tx_timestamp, transaction_amount,
       CASE WHEN user_id IS NOT NULL AND overall > 0 THEN cents / overall END AS ratio_to_overall,
       CASE WHEN user_id IS NOT NULL AND micros IS NOT NULL AND earlier > 0 THEN cents / earlier END AS ratio_to_prior
FROM means
