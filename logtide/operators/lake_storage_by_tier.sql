-- Objects and bytes per bucket, family, tier and day.
WITH parts AS (
    SELECT *, split_part(object_key, '/', 1) AS s1,
           CASE WHEN len(string_split(object_key, '/')) >= 2 THEN split_part(object_key, '/', 2) END AS s2,
           regexp_extract(object_key, '^[^/]*/[^/]*/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', ['y', 'm', 'd']) AS dd
    FROM lake_objects
), classified AS (
    SELECT bucket, size_bytes,
           CASE WHEN contains(object_key, '/') AND s1 IN ('cloudfronts', 's3buckets', 'cloudtrail') THEN s1
                WHEN starts_with(object_key, 'unrecognized/') THEN 'unrecognized' ELSE 'other' END AS family,
           dd, try_strptime(dd.y || '-' || dd.m || '-' || dd.d, '%Y-%m-%d') IS NOT NULL AND dd.y <> '' AS ok, s2
    FROM parts
)
SELECT bucket, family,
       CASE WHEN family = 'unrecognized' THEN 'quarantine'
            WHEN s2 = 'raw' THEN 'raw' WHEN s2 IN ('search', 'trail') THEN 'search'
            WHEN s2 = 'aggregated' THEN 'aggregated' WHEN s2 = 'digest' THEN 'digest' ELSE 'other' END AS tier,
       CASE WHEN ok THEN dd.y END AS year, CASE WHEN ok THEN dd.m END AS month, CASE WHEN ok THEN dd.d END AS day,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM classified GROUP BY ALL
