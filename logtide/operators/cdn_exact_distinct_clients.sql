-- Exact distinct client addresses per host and day.
WITH rows AS ({cdn_search_rows})
SELECT host, year, month, day, count(*) AS requests, count(DISTINCT requestip) AS clients
FROM rows GROUP BY ALL
