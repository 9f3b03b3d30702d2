-- Daily requests, errors and bytes sent per bucket and operation.
WITH rows AS ({storage_search_rows})
SELECT bucket, operation, year, month, day, count(*) AS requests,
       count(*) FILTER (WHERE errorcode IS NOT NULL AND errorcode <> '-') AS errors,
       CAST(sum(bytessent) AS BIGINT) AS bytes_sent
FROM rows GROUP BY ALL
