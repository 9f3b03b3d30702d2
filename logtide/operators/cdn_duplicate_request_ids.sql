-- Request ids on more than one record.
WITH rows AS ({cdn_search_rows})
SELECT requestid, count(*) AS rows, count(DISTINCT (year, month, day, hour)) AS hours
FROM rows WHERE requestid IS NOT NULL AND requestid <> '-' GROUP BY requestid HAVING count(*) > 1
