-- The payments with their UTC calendar fields, their time in microseconds and their amount in cents.
SELECT *,
       timezone('UTC', tx_timestamp)::DATE AS tx_date,
       hour(timezone('UTC', tx_timestamp))::INTEGER AS tx_hour,
       (dayofweek(timezone('UTC', tx_timestamp)) + 1)::INTEGER AS tx_dayofweek,
       epoch_us(tx_timestamp) AS micros,
       round(transaction_amount * 100)::BIGINT AS cents
FROM card_transactions
