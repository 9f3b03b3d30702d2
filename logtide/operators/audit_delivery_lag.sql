-- Seconds from event to the end of the file's hour, per service and day.
WITH rows AS ({audit_search_rows}),
timed AS (SELECT *, strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS h,
                 epoch(strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') + INTERVAL 1 HOUR)
                   - epoch(ts) AS lag
          FROM rows WHERE ts IS NOT NULL)
SELECT eventsource, year, month, day, count(*) AS events, count(*) FILTER (WHERE ts < h) AS earlier_hour,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds, avg(lag) AS avg_lag_seconds
FROM timed GROUP BY ALL
