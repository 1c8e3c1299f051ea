SELECT *, timezone('UTC', tx_timestamp)::DATE AS tx_date
FROM card_transactions
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC, user_id DESC, tx_timestamp DESC, transaction_amount DESC, merchant_id DESC,
             location_country DESC, device_type DESC, ip_address DESC, device_id DESC, is_fraud DESC
) = 1
