-- Objects in no table partition, digest partition or quarantine, with the first reason that applies.
WITH known AS (SELECT object_key FROM ({lake_partition_objects})),
others AS (
    SELECT * FROM lake_objects
    WHERE NOT starts_with(object_key, 'unrecognized/') AND object_key NOT IN (SELECT object_key FROM known)
)
SELECT object_key, bucket, size_bytes,
       CASE WHEN size_bytes = 0 OR starts_with(regexp_extract(object_key, '[^/]*$'), '_')
                 OR starts_with(regexp_extract(object_key, '[^/]*$'), '.') OR contains(object_key, '_$folder$')
                 THEN 'marker'
            WHEN starts_with(object_key, 'query-results/') THEN 'scratch'
            WHEN regexp_matches(object_key, '^(cloudfronts/raw|s3buckets/raw|cloudtrail/raw|cloudfronts/search|s3buckets/search|cloudtrail/trail|cloudfronts/aggregated|s3buckets/aggregated|cloudtrail/aggregated|cloudtrail/digest)/')
                 THEN 'bad_partition'
            ELSE 'unknown' END AS reason
FROM others
