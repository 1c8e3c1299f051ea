SELECT transaction_id, t.user_id, tx_timestamp, count(viewed_at) AS view_count,
       count(DISTINCT session_id) AS session_count, count(*) FILTER (page_kind = 'checkout') AS checkout_views,
       avg(dwell_ms) AS avg_dwell_ms
FROM (SELECT *, row_number() OVER () AS row_id FROM card_transactions) t
LEFT JOIN (SELECT session_id, user_id, unnest(page_views, recursive := true) FROM web_sessions) v
       ON v.user_id = t.user_id AND viewed_at BETWEEN tx_timestamp - INTERVAL 30 MINUTES AND tx_timestamp
WHERE t.user_id IS NOT NULL AND tx_timestamp IS NOT NULL
GROUP BY row_id, transaction_id, t.user_id, tx_timestamp
UNION ALL BY NAME
SELECT transaction_id, user_id, tx_timestamp FROM card_transactions WHERE user_id IS NULL OR tx_timestamp IS NULL
