WITH shifted AS (
    SELECT *, transaction_amount - min(transaction_amount) OVER () AS a, tx_hour - min(tx_hour) OVER () AS h,
           tx_dayofweek - min(tx_dayofweek) OVER () AS d
    FROM dated_payments
)
SELECT transaction_id, tx_timestamp, transaction_amount,
       coalesce(a / nullif(max(a) OVER (), 0), a + 0.5) AS amount_scaled,
       coalesce(h / nullif(max(h) OVER (), 0), h + 0.5) AS hour_scaled,
       coalesce(d / nullif(max(d) OVER (), 0), d + 0.5) AS dayofweek_scaled
FROM shifted
