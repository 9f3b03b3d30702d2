-- Failed calls per identity and error code.
WITH rows AS ({audit_search_rows})
SELECT principal, errorcode, count(*) AS failures, count(DISTINCT (eventsource, eventname)) AS actions,
       min(ts) AS first_failure, max(ts) AS last_failure
FROM rows WHERE errorcode IS NOT NULL GROUP BY ALL
