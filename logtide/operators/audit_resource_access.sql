-- Per named resource: mentions, identities and time span.
WITH rows AS ({audit_search_rows}),
mentions AS (SELECT principal, ts, unnest(resources) AS r FROM rows)
SELECT r.ARN AS resource_arn, r.type AS resource_type, count(*) AS mentions,
       count(DISTINCT principal) AS principals, min(ts) AS first_seen, max(ts) AS last_seen
FROM mentions WHERE r.ARN IS NOT NULL GROUP BY ALL
