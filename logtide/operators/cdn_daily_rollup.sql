-- CDN traffic and latency per day, host, URI and status, computed from the day's rows.
WITH rows AS ({cdn_search_rows})
SELECT host, uri, status, year, month, day, count(*) AS count, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(CAST(timetaken AS DOUBLE)) AS min_time, max(CAST(timetaken AS DOUBLE)) AS max_time,
       avg(CAST(timetaken AS DOUBLE)) AS avg_time, stddev_samp(CAST(timetaken AS DOUBLE)) AS stddev_time
FROM rows GROUP BY year, month, day, host, uri, status
