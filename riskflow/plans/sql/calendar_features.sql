SELECT transaction_id, tx_timestamp, tx_hour, tx_dayofweek, day(tx_date)::INTEGER AS tx_dayofmonth,
       month(tx_date)::INTEGER AS tx_month, quarter(tx_date)::INTEGER AS tx_quarter, isodow(tx_date) >= 6 AS is_weekend
FROM dated_payments
