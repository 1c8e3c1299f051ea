SELECT transaction_id, t.device_id, tx_timestamp, report_id, reported_at, os_name, is_emulator
FROM (SELECT *, row_number() OVER () AS row_id FROM card_transactions) t
LEFT JOIN parsed_reports r ON r.device_id = t.device_id AND reported_at <= tx_timestamp
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, report_id DESC) = 1
