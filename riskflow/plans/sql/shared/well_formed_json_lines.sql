-- The typed fields of every JSON line that keeps to the declared schema.
WITH objects AS MATERIALIZED (
    SELECT line_id, received_at, raw_line::JSON AS j
    FROM json_feed_lines
    WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
), typed AS (
    SELECT line_id, received_at, j,
           j ->> 'transaction_id' AS transaction_id,
           j ->> 'user_id' AS user_id,
           CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                    THEN to_timestamp(try_cast(j ->> 'timestamp' AS BIGINT))
                WHEN regexp_full_match(j ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN try_cast(j ->> 'timestamp' AS TIMESTAMPTZ)
           END AS tx_timestamp,
           try_cast(j ->> 'transaction_amount' AS DOUBLE) AS transaction_amount,
           j ->> 'merchant_id' AS merchant_id,
           j ->> 'location_country' AS location_country,
           j ->> 'device_type' AS device_type,
           CASE WHEN json_type(j, '$.is_fraud') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> 'is_fraud' AS INTEGER) END AS is_fraud
    FROM objects
)
SELECT * EXCLUDE (j)
FROM typed
WHERE list_has_all(
          ['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'],
          json_type(j, ['$.transaction_id', '$.user_id', '$.merchant_id', '$.location_country', '$.device_type']))
  AND coalesce(json_type(j, '$.transaction_amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND ((j ->> 'timestamp') IS NULL OR tx_timestamp IS NOT NULL)
  AND ((j ->> 'is_fraud') IS NULL OR is_fraud IS NOT NULL)
