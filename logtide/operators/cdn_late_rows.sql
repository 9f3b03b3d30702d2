-- Records stamped outside the hour of their file.
WITH rows AS ({cdn_search_rows}),
timed AS (
    SELECT year, month, day, hour, host,
           CASE WHEN date IS NOT NULL AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts,
           strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS h
    FROM rows
)
SELECT year, month, day, hour, host,
       count(*) FILTER (WHERE ts < h) AS early_rows,
       count(*) FILTER (WHERE ts >= h + INTERVAL 1 HOUR) AS late_rows,
       CAST(max(CASE WHEN ts < h THEN epoch(h) - epoch(ts)
                     WHEN ts >= h + INTERVAL 1 HOUR THEN epoch(ts) - epoch(h + INTERVAL 1 HOUR) END) AS BIGINT)
           AS max_offset_seconds
FROM timed WHERE ts IS NOT NULL AND (ts < h OR ts >= h + INTERVAL 1 HOUR)
GROUP BY ALL
