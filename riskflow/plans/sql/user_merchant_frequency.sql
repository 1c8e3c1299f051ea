SELECT user_id, merchant_id, count(*) AS pair_count,
       (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM card_transactions
WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY user_id, merchant_id
