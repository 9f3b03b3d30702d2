-- Least-squares trend of each host's zero-filled hourly requests, x in hours since 2024-02-01.
WITH rows AS ({cdn_search_rows}),
counts AS (
    SELECT host, strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS ts, count(*) AS n
    FROM rows WHERE host IS NOT NULL GROUP BY ALL
), bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM counts),
grid AS (
    SELECT h.host, t.ts FROM (SELECT DISTINCT host FROM counts) h,
         (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds) t
), dense AS (
    SELECT g.host, (epoch(g.ts) - epoch(TIMESTAMP '2024-02-01 00:00:00')) / 3600.0 AS x,
           CAST(coalesce(c.n, 0) AS DOUBLE) AS y
    FROM grid g LEFT JOIN counts c USING (host, ts)
)
SELECT host, count(*) AS hours, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM dense GROUP BY host
