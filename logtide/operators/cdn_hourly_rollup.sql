-- CDN hourly rollup computed straight from the delivered lines.
WITH rows AS (
    {cdn_search_rows}
)
SELECT host, uri, status, count(*) AS count, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(CAST(timetaken AS DOUBLE)) AS min_time, max(CAST(timetaken AS DOUBLE)) AS max_time,
       avg(CAST(timetaken AS DOUBLE)) AS avg_time, stddev_samp(CAST(timetaken AS DOUBLE)) AS stddev_time,
       year, month, day, hour
FROM rows
GROUP BY year, month, day, hour, host, uri, status
