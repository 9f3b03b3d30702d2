-- Per requester and day: requests, running totals, active days and first day.
WITH rows AS ({storage_search_rows}),
daily AS (SELECT requester, year, month, day, count(*) AS requests FROM rows WHERE requester IS NOT NULL GROUP BY ALL)
SELECT requester, year, month, day, requests,
       CAST(sum(requests) OVER w AS BIGINT) AS cumulative_requests,
       CAST(row_number() OVER w AS BIGINT) AS active_days, row_number() OVER w = 1 AS first_day
FROM daily WINDOW w AS (PARTITION BY requester ORDER BY year, month, day ROWS UNBOUNDED PRECEDING)
