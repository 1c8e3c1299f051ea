-- Each distinct device report with the members of its payload that have the expected JSON type.
WITH objects AS MATERIALIZED (
    SELECT DISTINCT report_id, device_id, reported_at,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS j
    FROM device_reports
)
SELECT report_id, device_id, reported_at, j IS NOT NULL AS parsed,
       CASE WHEN json_type(j, '$.os.name') = 'VARCHAR' THEN j ->> '$.os.name' END AS os_name,
       CASE WHEN json_type(j, '$.os.version') = 'VARCHAR' THEN j ->> '$.os.version' END AS os_version,
       CASE WHEN json_type(j, '$.language') = 'VARCHAR' THEN j ->> '$.language' END AS device_language,
       CASE WHEN json_type(j, '$.screen.width') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.screen.width' AS INTEGER) END AS screen_width,
       CASE WHEN json_type(j, '$.screen.height') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.screen.height' AS INTEGER) END AS screen_height,
       CASE WHEN json_type(j, '$.emulator') = 'BOOLEAN' THEN (j ->> '$.emulator') = 'true' END AS is_emulator,
       CASE WHEN json_type(j, '$.plugins') = 'ARRAY' THEN json_array_length(j, '$.plugins')::INTEGER END AS plugin_count
FROM objects
