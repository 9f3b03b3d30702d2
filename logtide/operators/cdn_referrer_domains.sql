-- Referring domains per day.
WITH rows AS ({cdn_search_rows}),
dom AS (
    SELECT lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@\s]+)(?::[0-9]*)?(?:/.*)?$', 1)) AS d,
           host, year, month, day
    FROM rows WHERE regexp_full_match(referrer, '[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@\s]+)(?::[0-9]*)?(?:/.*)?')
)
SELECT d AS referrer_domain, year, month, day, count(*) AS requests, count(DISTINCT host) AS hosts
FROM dom WHERE d <> '' GROUP BY ALL
