WITH passes AS (
    SELECT transaction_id <> '' AS transaction_id_present,
           user_id <> '' AS user_id_present,
           count(transaction_id) OVER (PARTITION BY transaction_id) = 1 AS transaction_id_unique,
           merchant_id IN (SELECT merchant_id FROM merchants) AS merchant_known,
           epoch_us(ingested_at) - epoch_us(tx_timestamp) BETWEEN 0 AND 720 * 3600000000 AS timestamp_plausible,
           transaction_amount > 0 AS amount_positive,
           regexp_full_match(location_country, '[A-Z][A-Z]') AS country_format,
           device_type IN ('mobile', 'desktop', 'tablet') AS device_type_known,
           is_fraud IN (0, 1) AS label_binary
    FROM card_transactions
)
SELECT rule_name, (SELECT count(*) FROM passes) AS rows_checked, rows_failed,
       coalesce(rows_failed / nullif((SELECT count(*) FROM passes), 0), 0) AS failure_rate
FROM (
    UNPIVOT (SELECT count(nullif(coalesce(COLUMNS(*), false), true)) FROM passes)
    ON COLUMNS(*) INTO NAME rule_name VALUE rows_failed
)
