-- Object-storage hourly rollup computed straight from the delivered lines.
WITH rows AS (
    {storage_search_rows}
)
SELECT bucket AS bucket_name, httpstatus AS status, count(*) AS count, year, month, day, hour
FROM rows
GROUP BY year, month, day, hour, bucket, httpstatus
