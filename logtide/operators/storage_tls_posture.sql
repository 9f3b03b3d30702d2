-- Requests and requesters per bucket, TLS version, signature version and auth type.
WITH rows AS ({storage_search_rows})
SELECT bucket, tlsversion, sigv, authtype, count(*) AS requests, count(DISTINCT requester) AS requesters
FROM rows GROUP BY ALL
