-- Share of requests answered with a server error per edge location and day.
WITH rows AS ({cdn_search_rows})
SELECT location, year, month, day, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_rate
FROM rows GROUP BY ALL
