SELECT transaction_id, user_id, merchant_id, tx_timestamp, transaction_amount,
       transaction_amount * (tx_hour < 6)::INTEGER AS amount_at_night,
       transaction_amount * (location_country <> home_country)::INTEGER AS amount_abroad,
       transaction_amount * 2 * 6371 * asin(sqrt(
           sin(radians(latitude - home_latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(home_latitude)) * sin(radians(longitude - home_longitude) / 2) ^ 2
       )) AS amount_km,
       CASE WHEN tx_date > signup_date THEN transaction_amount / (tx_date - signup_date) END AS amount_per_account_day
FROM dated_payments LEFT JOIN user_profiles USING (user_id) LEFT JOIN merchants USING (merchant_id)
