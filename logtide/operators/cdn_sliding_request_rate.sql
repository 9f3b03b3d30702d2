-- Requests and server errors per host in 5-minute windows starting every minute.
WITH rows AS ({cdn_search_rows}),
timed AS (
    SELECT host, status,
           CASE WHEN date IS NOT NULL AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM rows
), starts AS (
    SELECT host, status, date_trunc('minute', ts) - INTERVAL (k) MINUTE AS window_start
    FROM timed, range(0, 5) r(k) WHERE host IS NOT NULL AND ts IS NOT NULL
)
SELECT host, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM starts GROUP BY ALL
