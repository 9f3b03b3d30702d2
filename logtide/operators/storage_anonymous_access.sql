-- Daily unauthenticated access per bucket.
WITH rows AS ({storage_search_rows}),
flagged AS (
    SELECT *, operation IN ('REST.GET.OBJECT', 'WEBSITE.GET.OBJECT') AND httpstatus IN ('200', '206') AS served
    FROM rows WHERE requester = '-'
)
SELECT bucket, year, month, day, count(*) AS requests, count(*) FILTER (WHERE served) AS served,
       count(*) FILTER (WHERE httpstatus = '403') AS denied, count(DISTINCT remoteip) AS clients,
       CAST(sum(bytessent) FILTER (WHERE served) AS BIGINT) AS bytes_sent
FROM flagged GROUP BY ALL
