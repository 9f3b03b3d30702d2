-- Objects of the CDN and storage raw and search tiers on the expired day, as of the newest listed object.
WITH cutoff AS (SELECT CAST(max(last_modified) - INTERVAL 90 DAY AS DATE) AS d FROM lake_objects),
parsed AS (
    SELECT bucket, object_key, size_bytes,
           regexp_extract(object_key, '^(.+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', ['root', 'y', 'm', 'd']) AS p
    FROM lake_objects
)
SELECT bucket, object_key, p.root AS root, p.y AS year, p.m AS month, p.d AS day, size_bytes
FROM parsed, cutoff
WHERE ((p.root IN ('cloudfronts/raw', 's3buckets/raw') AND bucket = 'partitioned-logs-lake')
    OR (p.root IN ('cloudfronts/search', 's3buckets/search') AND bucket = 'optimized-logs-lake'))
  AND try_strptime(p.y || '-' || p.m || '-' || p.d, '%Y-%m-%d') = cutoff.d
