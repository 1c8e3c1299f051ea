SELECT merchant_id, to_timestamp(quarter_no * 900) AS window_start, to_timestamp(quarter_no * 900 + 3600) AS window_end,
       count(*) AS tx_count, coalesce(sum(cents), 0) / 100 AS amount_sum
FROM (
    SELECT merchant_id, cents, floor(micros / 900000000) - unnest(range(4)) AS quarter_no
    FROM dated_payments
    WHERE merchant_id IS NOT NULL AND epoch_us(ingested_at) - micros BETWEEN 0 AND 86400000000
)
GROUP BY merchant_id, quarter_no
