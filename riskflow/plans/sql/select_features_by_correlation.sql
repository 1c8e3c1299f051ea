WITH usable AS (
    SELECT * FROM dated_payments
    WHERE tx_timestamp IS NOT NULL AND transaction_amount IS NOT NULL AND is_fraud IN (0, 1)
), candidates AS (
    SELECT unnest(['transaction_amount', 'tx_hour', 'tx_dayofweek']) AS feature_name,
           unnest([corr(transaction_amount, is_fraud), corr(tx_hour, is_fraud), corr(tx_dayofweek, is_fraud)])
               AS correlation
    FROM usable
    UNION ALL
    -- The point-biserial form: how far the category's fraud rate lies from the overall one.
    SELECT name || '=' || category,
           (avg(is_fraud) - (SELECT avg(is_fraud) FROM usable)) / (SELECT nullif(stddev_pop(is_fraud), 0) FROM usable)
               * sqrt(count(*) / nullif((SELECT count(*) FROM usable) - count(*), 0))
    FROM (UNPIVOT usable ON location_country, device_type, merchant_id INTO NAME name VALUE category)
    GROUP BY name, category
)
SELECT feature_name,
       (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature_name))::INTEGER AS feature_rank, correlation
FROM candidates
WHERE isfinite(correlation)
QUALIFY feature_rank <= 20
