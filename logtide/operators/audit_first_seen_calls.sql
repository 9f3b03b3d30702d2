-- First call of each action by each identity.
WITH rows AS ({audit_search_rows}),
valid AS (SELECT * FROM rows WHERE principal IS NOT NULL AND eventsource IS NOT NULL AND eventname IS NOT NULL
                                AND eventid IS NOT NULL AND ts IS NOT NULL)
SELECT principal, eventsource, eventname, min(ts) AS first_time,
       arg_min(eventid, (ts, eventid COLLATE "C")) AS first_eventid,
       arg_min(awsregion, (ts, eventid COLLATE "C")) AS first_region, count(*) AS calls
FROM valid GROUP BY ALL
