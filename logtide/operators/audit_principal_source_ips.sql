-- Per identity: calls, source addresses, regions and time span.
WITH rows AS ({audit_search_rows})
SELECT principal, count(*) AS calls, count(DISTINCT sourceipaddress) AS source_ips,
       count(DISTINCT awsregion) AS regions, min(ts) AS first_call, max(ts) AS last_call
FROM rows WHERE principal IS NOT NULL GROUP BY principal
