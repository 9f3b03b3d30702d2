-- Daily error codes per bucket and status with distinct requesters.
WITH rows AS ({storage_search_rows})
SELECT bucket, errorcode, httpstatus, year, month, day, count(*) AS requests, count(DISTINCT requester) AS requesters
FROM rows WHERE errorcode IS NOT NULL AND errorcode <> '-' GROUP BY ALL
