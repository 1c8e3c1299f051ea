WITH fitted AS (
    SELECT * FROM dated_payments WHERE tx_date < DATE '2025-04-09' AND transaction_amount IS NOT NULL
), encoder AS (
    SELECT (SELECT coalesce(list(x ORDER BY n DESC, x), [])
            FROM (SELECT location_country AS x, count(*) AS n FROM fitted WHERE x IS NOT NULL GROUP BY x)) AS countries,
           (SELECT coalesce(list(x ORDER BY n DESC, x), [])
            FROM (SELECT device_type AS x, count(*) AS n FROM fitted WHERE x IS NOT NULL GROUP BY x)) AS devices,
           nullif(stddev_samp(transaction_amount), 0) AS amount_unit,
           nullif(stddev_samp(tx_hour), 0) AS hour_unit,
           nullif(stddev_samp(tx_dayofweek), 0) AS day_unit
    FROM fitted
)
SELECT transaction_id, tx_timestamp, transaction_amount, location_country, device_type,
       [(x IS NOT DISTINCT FROM location_country)::DOUBLE FOR x IN countries]
       || [(x IS NOT DISTINCT FROM device_type)::DOUBLE FOR x IN devices]
       || [coalesce(x, 0) FOR x IN [transaction_amount / amount_unit, tx_hour / hour_unit, tx_dayofweek / day_unit]]
           AS features
FROM dated_payments, encoder
WHERE tx_date >= DATE '2025-04-09' AND transaction_amount IS NOT NULL
