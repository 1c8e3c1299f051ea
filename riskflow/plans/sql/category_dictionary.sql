SELECT column_name, category, count(*) AS frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index
FROM (UNPIVOT card_transactions ON location_country, device_type, merchant_id INTO NAME column_name VALUE category)
GROUP BY column_name, category
