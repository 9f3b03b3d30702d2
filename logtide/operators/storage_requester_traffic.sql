-- Per requester: requests, bytes, buckets and request time span.
WITH rows AS ({storage_search_rows})
SELECT requester, count(*) AS requests, CAST(sum(bytessent) AS BIGINT) AS bytes_sent,
       count(DISTINCT bucket) AS buckets,
       min(try_strptime(requestdatetime, '%d/%b/%Y:%H:%M:%S %z')) AS first_request,
       max(try_strptime(requestdatetime, '%d/%b/%Y:%H:%M:%S %z')) AS last_request
FROM rows WHERE requester IS NOT NULL GROUP BY requester
