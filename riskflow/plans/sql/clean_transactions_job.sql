WITH latest AS (
    SELECT *, round(transaction_amount * 100) AS cents
    FROM card_transactions
    WHERE transaction_id <> '' AND user_id <> '' AND tx_timestamp IS NOT NULL AND transaction_amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, user_id DESC, tx_timestamp DESC, transaction_amount DESC, merchant_id DESC,
                 location_country DESC, device_type DESC, ip_address DESC, device_id DESC, is_fraud DESC
    ) = 1
), quartiles AS (
    SELECT *, quantile_cont(cents, 0.25) OVER () AS q1, quantile_cont(cents, 0.75) OVER () AS q3 FROM latest
)
SELECT * EXCLUDE (cents, q1, q3) REPLACE (
           coalesce(merchant_id, 'missing') AS merchant_id,
           coalesce(location_country, 'missing') AS location_country,
           coalesce(device_type, 'missing') AS device_type,
           CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS is_fraud
       ),
       cents NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
FROM quartiles
