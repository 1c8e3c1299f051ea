WITH latest AS (
    SELECT transaction_id, location_country, device_type
    FROM card_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ingested_at DESC, location_country DESC, device_type DESC
    ) = 1
)
SELECT model_version, location_country, device_type,
       count(*) FILTER (alert AND fraud) AS tp, count(*) FILTER (alert AND NOT fraud) AS fp,
       count(*) FILTER (NOT alert AND fraud) AS fn, count(*) FILTER (NOT alert AND NOT fraud) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, coalesce(fp / nullif(fp + tn, 0), 0) AS fpr
FROM judged_scores LEFT JOIN latest USING (transaction_id)
GROUP BY model_version, location_country, device_type
