WITH arrivals AS (
    SELECT *, epoch_us(ingested_at) // 3600000000 AS hour_no FROM dated_payments
)
SELECT to_timestamp(hour_no * 3600) AS hour_start,
       count(ingested_at) AS row_count,
       count(*) FILTER (epoch_us(ingested_at) - micros > 3600000000) AS late_rows,
       coalesce(sum(cents), 0) / 100 AS amount_sum
FROM (SELECT unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no FROM arrivals)
LEFT JOIN arrivals USING (hour_no)
GROUP BY hour_no
