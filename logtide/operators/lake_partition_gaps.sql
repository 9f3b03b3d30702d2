-- Hours of the overall raw delivery range in which a raw table got no file.
WITH present AS (
    SELECT DISTINCT table_name, strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS ts
    FROM ({lake_partition_objects})
    WHERE table_name IN ('cloudfront_raw', 's3buckets_raw', 'cloudtrail_raw')
), bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM present),
grid AS (
    SELECT t.table_name, h.ts
    FROM (VALUES ('cloudfront_raw'), ('s3buckets_raw'), ('cloudtrail_raw')) t(table_name),
         (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds) h
)
SELECT table_name, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
       strftime(ts, '%H') AS hour
FROM grid ANTI JOIN present USING (table_name, ts)
