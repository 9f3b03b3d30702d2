-- Hour partitions each lake table must register.
WITH roots(root, table_name) AS (VALUES
    ('cloudfronts/raw', 'cloudfront_raw'), ('s3buckets/raw', 's3buckets_raw'), ('cloudtrail/raw', 'cloudtrail_raw'),
    ('cloudfronts/search', 'cloudfront_search'), ('s3buckets/search', 's3buckets_search'),
    ('cloudtrail/trail', 'cloudtrail_search'), ('cloudfronts/aggregated', 'cloudfront_aggregated'),
    ('s3buckets/aggregated', 's3buckets_aggregated'), ('cloudtrail/aggregated', 'cloudtrail_aggregated')),
parsed AS (
    SELECT object_key, size_bytes,
           regexp_extract(object_key, '^(.+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/([^/]+)$',
                          ['root', 'y', 'm', 'd', 'h', 'name']) AS p
    FROM lake_objects
), counted AS (
    SELECT r.table_name, p.root, p.y AS year, p.m AS month, p.d AS day, p.h AS hour, size_bytes
    FROM parsed JOIN roots r ON r.root = p.root
    WHERE try_strptime(p.y || '-' || p.m || '-' || p.d || ' ' || p.h, '%Y-%m-%d %H') IS NOT NULL
      AND NOT starts_with(p.name, '_') AND NOT starts_with(p.name, '.')
)
SELECT table_name, year, month, day, hour,
       root || '/year=' || year || '/month=' || month || '/day=' || day || '/hour=' || hour || '/' AS location,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM counted GROUP BY table_name, root, year, month, day, hour
