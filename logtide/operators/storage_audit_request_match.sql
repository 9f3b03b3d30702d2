-- Request ids present in both access logs and audit events.
WITH s AS ({storage_search_rows}), a AS ({audit_search_rows}),
left_side AS (
    SELECT requestid, count(*) AS storage_rows,
           coalesce(list_sort(list_distinct(list(bucket COLLATE "C") FILTER (WHERE bucket IS NOT NULL))), []) AS buckets,
           coalesce(list_sort(list_distinct(list(operation COLLATE "C") FILTER (WHERE operation IS NOT NULL))), []) AS operations
    FROM s WHERE requestid IS NOT NULL AND requestid NOT IN ('', '-') GROUP BY requestid
), right_side AS (
    SELECT requestid, count(*) AS audit_events,
           coalesce(list_sort(list_distinct(list(eventname COLLATE "C") FILTER (WHERE eventname IS NOT NULL))), []) AS event_names,
           coalesce(list_sort(list_distinct(list(principal COLLATE "C") FILTER (WHERE principal IS NOT NULL))), []) AS principals
    FROM a WHERE requestid IS NOT NULL AND requestid NOT IN ('', '-') GROUP BY requestid
)
SELECT requestid, storage_rows, audit_events, buckets, operations, event_names, principals
FROM left_side JOIN right_side USING (requestid)
