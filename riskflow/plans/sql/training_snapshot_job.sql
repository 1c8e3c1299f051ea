WITH snapshots AS (
    SELECT snapshot_date, timezone('UTC', snapshot_date::TIMESTAMP) AS instant
    FROM (VALUES (DATE '2025-03-24'), (DATE '2025-03-31'), (DATE '2025-04-07'), (DATE '2025-04-14')) days(snapshot_date)
), delivered AS (
    SELECT snapshot_date, payments.* EXCLUDE (is_fraud)
    FROM snapshots JOIN card_transactions payments ON ingested_at < instant
    WHERE transaction_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, transaction_id
        ORDER BY ingested_at DESC, user_id DESC, tx_timestamp DESC, transaction_amount DESC, merchant_id DESC,
                 location_country DESC, device_type DESC, ip_address DESC, device_id DESC
    ) = 1
), judged AS (
    SELECT snapshot_date, transaction_id, is_fraud AS known_label, known_at AS label_known_at
    FROM snapshots JOIN fraud_verdicts ON known_at < instant
    WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, transaction_id ORDER BY known_at DESC, verdict_id DESC) = 1
)
SELECT * FROM delivered LEFT JOIN judged USING (snapshot_date, transaction_id)
