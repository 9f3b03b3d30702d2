-- The 20 busiest client addresses.
WITH rows AS ({cdn_search_rows}),
agg AS (
    SELECT requestip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT host) AS hosts,
           count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors
    FROM rows WHERE requestip IS NOT NULL GROUP BY requestip
)
SELECT *, CAST(row_number() OVER (ORDER BY requests DESC, requestip COLLATE "C") AS INTEGER) AS rank
FROM agg QUALIFY rank <= 20
