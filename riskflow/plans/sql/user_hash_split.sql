SELECT transaction_id, user_id, tx_timestamp, is_fraud,
       CASE WHEN ('0x' || left(md5(coalesce(user_id, '') || ':42'), 8))::BIGINT / 4294967296 < 0.8
            THEN 'train' ELSE 'test' END AS split_name
FROM card_transactions
