-- Audit events per file hour, service and region, from the delivered documents.
WITH files AS (
    SELECT file_key, body,
           regexp_extract(file_key, '^cloudtrail/AWSLogs/[^/]*/CloudTrail/[^/]*/([0-9]{4})/([0-9]{2})/([0-9]{2})/.*[0-9]{8}T([0-9]{2})',
                          ['y', 'm', 'd', 'h']) AS k
    FROM audit_log_files WHERE json_valid(body)
), events AS (
    SELECT k.y AS year, k.m AS month, k.d AS day, k.h AS hour,
           unnest(from_json(body, '{"Records":[{"eventSource":"VARCHAR","awsRegion":"VARCHAR"}]}').Records) AS e
    FROM files
    WHERE k.y <> '' AND try_strptime(k.y || '-' || k.m || '-' || k.d || ' ' || k.h, '%Y-%m-%d %H') IS NOT NULL
)
SELECT e.eventSource AS eventsource, e.awsRegion AS awsregion, count(*) AS count, year, month, day, hour
FROM events GROUP BY ALL
