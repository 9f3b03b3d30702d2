-- Share of cacheable requests served from the edge cache per host and day.
WITH rows AS ({cdn_search_rows}),
agg AS (
    SELECT host, year, month, day, count(*) AS requests,
           count(*) FILTER (WHERE resulttype IN ('Hit', 'RefreshHit')) AS hits,
           count(*) FILTER (WHERE resulttype = 'Miss') AS misses
    FROM rows GROUP BY ALL
)
SELECT *, CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS hit_ratio FROM agg
