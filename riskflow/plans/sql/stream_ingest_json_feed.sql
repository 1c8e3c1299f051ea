SELECT * EXCLUDE (received_at), timezone('UTC', tx_timestamp)::DATE AS tx_date FROM well_formed_json_lines
