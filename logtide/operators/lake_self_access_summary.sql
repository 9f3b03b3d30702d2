-- Who reads, writes and deletes in the lake's own buckets.
WITH rows AS ({lake_access_read})
SELECT bucket, requester, operation, count(*) AS requests,
       count(*) FILTER (WHERE errorcode IS NOT NULL AND errorcode <> '-') AS errors,
       CAST(sum(bytessent) AS BIGINT) AS bytes_sent,
       count(DISTINCT key) FILTER (WHERE key IS NOT NULL AND key <> '-') AS objects
FROM rows GROUP BY ALL
