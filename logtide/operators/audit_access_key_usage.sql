-- Per access key: identities, calls, addresses, regions and time span.
WITH rows AS ({audit_search_rows})
SELECT accesskeyid, count(DISTINCT principal) AS principals, count(*) AS calls,
       count(DISTINCT sourceipaddress) AS source_ips, count(DISTINCT awsregion) AS regions,
       min(ts) AS first_used, max(ts) AS last_used
FROM rows WHERE accesskeyid IS NOT NULL AND accesskeyid <> '' GROUP BY accesskeyid
