-- Client visits split at gaps of more than 30 minutes.
WITH rows AS ({cdn_search_rows}),
timed AS (
    SELECT requestip, uri, bytes,
           CASE WHEN date IS NOT NULL AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM rows
), valid AS (SELECT * FROM timed WHERE requestip IS NOT NULL AND ts IS NOT NULL),
gaps AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY requestip ORDER BY ts) IS NULL
                     OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY requestip ORDER BY ts)) > 1800
                   THEN 1 ELSE 0 END AS brk
    FROM valid
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY requestip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
)
SELECT requestip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT uri) AS uris, CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY requestip, sid
