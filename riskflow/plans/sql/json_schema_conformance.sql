WITH objects AS MATERIALIZED (
    SELECT raw_line::JSON AS j
    FROM json_feed_lines
    WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
), declared (field_name, allowed) AS (
    VALUES ('transaction_id', ['string', 'integer']), ('user_id', ['string', 'integer']),
           ('merchant_id', ['string', 'integer']), ('location_country', ['string', 'integer']),
           ('device_type', ['string', 'integer']), ('timestamp', ['string', 'integer']),
           ('transaction_amount', ['integer', 'decimal']), ('is_fraud', ['integer'])
), members AS (
    SELECT j, unnest(list_distinct(json_keys(j) || (SELECT list(field_name) FROM declared))) AS field_name
    FROM objects
), counted AS (
    SELECT field_name,
           CASE coalesce(json_type(j, '/' || field_name), 'ABSENT')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                WHEN 'DOUBLE' THEN 'decimal' WHEN 'ABSENT' THEN 'absent'
                ELSE lower(json_type(j, '/' || field_name)) END AS found_type,
           count(*) AS line_count
    FROM members
    GROUP BY ALL
)
SELECT field_name, found_type, line_count,
       CASE WHEN allowed IS NULL THEN 'unexpected'
            WHEN found_type IN ('null', 'absent') THEN 'missing'
            WHEN list_contains(allowed, found_type) THEN 'ok'
            ELSE 'wrong_type' END AS verdict
FROM counted LEFT JOIN declared USING (field_name)
