-- Distinct events of root identities, from the copy in the earliest file hour.
WITH rows AS ({audit_search_rows}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY year, month, day, hour) AS rn
    FROM rows WHERE identity_type = 'Root' AND eventid IS NOT NULL
)
SELECT eventid, ts AS eventtime, recipientaccountid, eventsource, eventname, awsregion, sourceipaddress,
       useragent, errorcode
FROM ranked WHERE rn = 1
