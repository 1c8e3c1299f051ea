SELECT is_fraud, count(*) AS row_count,
       nullif(count(is_fraud), 0) / sum(count(is_fraud)) OVER () AS share
FROM card_transactions
GROUP BY is_fraud
