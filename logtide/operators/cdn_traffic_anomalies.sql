-- Host-hours far above the host's previous 24 hours, on the zero-filled hourly series.
WITH rows AS ({cdn_search_rows}),
counts AS (
    SELECT host, strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS ts, count(*) AS n
    FROM rows WHERE host IS NOT NULL GROUP BY ALL
), bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM counts),
grid AS (
    SELECT h.host, t.ts FROM (SELECT DISTINCT host FROM counts) h,
         (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds) t
), dense AS (
    SELECT g.host, g.ts, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c USING (host, ts)
), stats AS (
    SELECT host, ts, n,
           avg(n) OVER w AS baseline_mean, stddev_samp(n) OVER w AS baseline_stddev,
           count(*) OVER w AS k
    FROM dense WINDOW w AS (PARTITION BY host ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT host, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
       strftime(ts, '%H') AS hour, n AS requests, baseline_mean, baseline_stddev,
       (n - baseline_mean) / baseline_stddev AS z
FROM stats
WHERE k = 24 AND baseline_stddev > 0 AND (n - baseline_mean) / baseline_stddev > 3
