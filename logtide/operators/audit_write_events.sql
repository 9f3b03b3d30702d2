-- Daily state-changing calls per service and action.
WITH rows AS ({audit_search_rows})
SELECT eventsource, eventname, year, month, day, count(*) AS calls, count(errorcode) AS failed,
       count(DISTINCT principal) AS principals
FROM rows WHERE readonly = 'false' GROUP BY ALL
