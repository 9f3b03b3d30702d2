-- Daily events per account and region over the whole day range, with a seven-day mean.
WITH rows AS ({audit_search_rows}),
counts AS (SELECT recipientaccountid AS account, awsregion, CAST(year || '-' || month || '-' || day AS DATE) AS d,
                  count(*) AS events FROM rows GROUP BY ALL),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM counts),
grid AS (SELECT p.account, p.awsregion, CAST(t.d AS DATE) AS d
         FROM (SELECT DISTINCT account, awsregion FROM counts) p,
              (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM bounds) t),
dense AS (SELECT g.account, g.awsregion, g.d, coalesce(c.events, 0) AS events
          FROM grid g LEFT JOIN counts c
            ON g.account IS NOT DISTINCT FROM c.account AND g.awsregion IS NOT DISTINCT FROM c.awsregion AND g.d = c.d)
SELECT account, awsregion, strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day, events,
       avg(events) OVER (PARTITION BY account, awsregion ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM dense
