SELECT transaction_id, user_id, merchant_id, tx_timestamp, customer_segment, home_country, merchant_category,
       merchant_country, (tx_date - signup_date)::INTEGER AS account_age_days,
       location_country <> home_country AS is_abroad,
       2 * 6371 * asin(sqrt(
           sin(radians(latitude - home_latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(home_latitude)) * sin(radians(longitude - home_longitude) / 2) ^ 2
       )) AS distance_km
FROM dated_payments LEFT JOIN user_profiles USING (user_id) LEFT JOIN merchants USING (merchant_id)
