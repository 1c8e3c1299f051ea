SELECT *, timezone('UTC', tx_timestamp)::DATE AS tx_date
FROM card_transactions
WHERE tx_date BETWEEN DATE '2025-03-29' AND DATE '2025-04-02'
