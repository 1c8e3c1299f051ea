-- Every CSV record with its typed fields, and the first rule it breaks.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                    ELSE field END, '')
        FOR field IN regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS f
    FROM csv_feed_lines
    WHERE raw_line NOT IN (
        '',
        'transaction_id,timestamp,transaction_amount,user_id,merchant_id,ip_address,device_id,location_country,is_fraud'
    )
)
SELECT line_id, file_name, received_at, raw_line,
       f[1] AS transaction_id,
       timezone('UTC', try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS tx_timestamp,
       try_cast(f[3] AS DOUBLE) AS transaction_amount,
       f[4] AS user_id, f[5] AS merchant_id, f[6] AS ip_address, f[7] AS device_id, f[8] AS location_country,
       try_cast(f[9] AS INTEGER) AS is_fraud,
       CASE WHEN len(f) <> 9 THEN 'field_count'
            WHEN f[2] IS NOT NULL
                 AND (tx_timestamp IS NULL OR NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
                THEN 'timestamp'
            WHEN NOT regexp_full_match(f[3], '-?\d+(\.\d+)?') THEN 'transaction_amount'
            WHEN f[9] IS NOT NULL AND (is_fraud IS NULL OR NOT regexp_full_match(f[9], '[+-]?\d+')) THEN 'is_fraud'
       END AS reason
FROM split
