-- Requests and bytes by host and result type with subtotals and a grand total.
WITH rows AS ({cdn_search_rows})
SELECT grouping(host) = 0 AS by_host, grouping(resulttype) = 0 AS by_resulttype, host, resulttype,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM rows GROUP BY CUBE (host, resulttype)
