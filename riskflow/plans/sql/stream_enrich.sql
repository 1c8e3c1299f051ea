SELECT transaction_id, user_id, merchant_id, tx_timestamp, transaction_amount, customer_segment, home_country,
       signup_date, merchant_name, merchant_category
FROM card_transactions LEFT JOIN user_profiles USING (user_id) LEFT JOIN merchants USING (merchant_id)
