SELECT (row_number() OVER (
           ORDER BY ingested_at DESC, transaction_id DESC, user_id DESC, tx_timestamp DESC, transaction_amount DESC,
                    merchant_id DESC, location_country DESC, device_type DESC, ip_address DESC, device_id DESC,
                    is_fraud DESC
       ))::INTEGER AS row_no, *
FROM card_transactions
QUALIFY row_no <= 5
