SELECT transaction_id, tx_timestamp, transaction_amount,
       coalesce((transaction_amount - avg(transaction_amount) OVER ())
                / nullif(stddev_samp(transaction_amount) OVER (), 0), transaction_amount * 0) AS amount_z,
       coalesce((tx_hour - avg(tx_hour) OVER ()) / nullif(stddev_samp(tx_hour) OVER (), 0), tx_hour * 0) AS hour_z,
       coalesce((tx_dayofweek - avg(tx_dayofweek) OVER ())
                / nullif(stddev_samp(tx_dayofweek) OVER (), 0), tx_dayofweek * 0) AS dayofweek_z
FROM dated_payments
