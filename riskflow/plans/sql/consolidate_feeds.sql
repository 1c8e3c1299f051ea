SELECT transaction_id, user_id, tx_timestamp, transaction_amount, merchant_id, location_country, device_type,
       ip_address, device_id, is_fraud, feed,
       count(*) FILTER (feed = 'csv') OVER (PARTITION BY transaction_id) AS csv_lines,
       count(*) FILTER (feed = 'json') OVER (PARTITION BY transaction_id) AS json_lines
FROM (
    SELECT *, 'csv' AS feed FROM parsed_csv_lines WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, 'json' AS feed FROM well_formed_json_lines
)
WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, feed = 'json' DESC, line_id DESC) = 1
