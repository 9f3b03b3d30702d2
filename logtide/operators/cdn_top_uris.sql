-- The ten most requested URIs per host, ties by URI in byte order.
WITH rows AS ({cdn_search_rows}),
counts AS (
    SELECT host, uri, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
    FROM rows WHERE host IS NOT NULL AND uri IS NOT NULL GROUP BY host, uri
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY host ORDER BY requests DESC, uri COLLATE "C" ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT host, uri, requests, bytes, rank FROM ranked WHERE rank <= 10
