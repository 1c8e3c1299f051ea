SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
            ELSE 'timestamp' END AS data_type,
       count(x) AS non_null_count,
       (SELECT count(*) FROM card_transactions) - count(x) AS null_count,
       count(*) FILTER (x = '') AS empty_count,
       count(DISTINCT x) AS distinct_count
FROM (DESCRIBE card_transactions)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM card_transactions) ON COLUMNS(*) INTO NAME column_name VALUE x
) USING (column_name)
GROUP BY column_name, column_type
