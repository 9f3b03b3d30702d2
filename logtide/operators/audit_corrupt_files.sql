-- Audit files whose document cannot yield events.
WITH checked AS (
    SELECT file_key, body,
           CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
                WHEN json_type(body, '$.Records') IS DISTINCT FROM 'ARRAY' THEN 'no_records' END AS reason
    FROM audit_log_files
)
SELECT file_key, reason, CAST(length(body) AS INTEGER) AS body_chars FROM checked WHERE reason IS NOT NULL
