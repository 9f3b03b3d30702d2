-- Daily mix of viewer protocol, HTTP version and TLS version.
WITH rows AS ({cdn_search_rows}),
agg AS (SELECT year, month, day, requestprotocol, httpversion, sslprotocol, count(*) AS requests FROM rows GROUP BY ALL)
SELECT *, requests / sum(requests) OVER (PARTITION BY year, month, day) AS share FROM agg
