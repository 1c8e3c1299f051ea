WITH periods AS (
    SELECT *, tx_date >= DATE '2025-04-09' AS is_current FROM dated_payments WHERE tx_date IS NOT NULL
), deciles AS (
    SELECT [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT list(transaction_amount ORDER BY transaction_amount) AS amounts
        FROM periods
        WHERE NOT is_current AND transaction_amount IS NOT NULL
    )
), sizes AS (
    SELECT unnest(['transaction_amount', 'tx_hour', 'location_country', 'device_type', 'merchant_id']) AS feature_name,
           count(*) FILTER (NOT is_current) AS baseline_rows, count(*) FILTER (is_current) AS current_rows
    FROM periods
), bins AS (
    SELECT feature_name, count(*) FILTER (NOT is_current) AS before, count(*) FILTER (is_current) AS since
    FROM (
        SELECT is_current,
               unnest(['transaction_amount', 'tx_hour', 'location_country', 'device_type', 'merchant_id']) AS feature_name,
               unnest([(cents * 0 + len([edge FOR edge IN edges IF edge < transaction_amount]))::VARCHAR,
                       tx_hour::VARCHAR, location_country, device_type, merchant_id]) AS bin
        FROM periods, deciles
    )
    GROUP BY feature_name, bin
)
SELECT feature_name, count(before) AS bin_count, baseline_rows, current_rows,
       CASE WHEN least(baseline_rows, current_rows) > 0 THEN sum((c - b) * ln(c / b)) END AS psi
FROM (
    SELECT *, greatest(before / nullif(baseline_rows, 0), 0.0001) AS b, greatest(since / nullif(current_rows, 0), 0.0001) AS c
    FROM sizes LEFT JOIN bins USING (feature_name)
)
GROUP BY feature_name, baseline_rows, current_rows
