-- Daily calls and failures per identity, service and action.
WITH rows AS ({audit_search_rows})
SELECT principal, eventsource, eventname, year, month, day, count(*) AS calls, count(errorcode) AS failures
FROM rows GROUP BY ALL
