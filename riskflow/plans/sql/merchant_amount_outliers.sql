WITH quartiles AS (
    SELECT merchant_id, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM dated_payments
    GROUP BY merchant_id
)
SELECT transaction_id, merchant_id, tx_timestamp, transaction_amount, low / 100 AS q1, high / 100 AS q3,
       CASE WHEN cents < low THEN 'low' ELSE 'high' END AS side
FROM dated_payments JOIN quartiles USING (merchant_id)
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
