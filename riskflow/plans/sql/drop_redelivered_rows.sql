SELECT * EXCLUDE (ingested_at), min(ingested_at) AS first_ingested_at, count(*) AS deliveries
FROM card_transactions
GROUP BY ALL
