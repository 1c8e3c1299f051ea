SELECT transaction_id,
       CASE WHEN group_draw < 0.3 THEN 'a' WHEN group_draw < 0.72 THEN 'b' ELSE 'c' END AS group_name,
       audit_draw < 0.005 AS audit_flag
FROM (
    SELECT DISTINCT transaction_id,
           ('0x' || left(md5(transaction_id || ':group'), 8))::BIGINT / 4294967296 AS group_draw,
           ('0x' || left(md5(transaction_id || ':audit'), 8))::BIGINT / 4294967296 AS audit_draw
    FROM card_transactions
    WHERE transaction_id IS NOT NULL
)
