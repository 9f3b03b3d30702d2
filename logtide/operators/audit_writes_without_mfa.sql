-- State-changing calls without MFA by users and assumed roles.
WITH rows AS ({audit_search_rows})
SELECT principal, identity_type, count(*) AS calls, count(DISTINCT (eventsource, eventname)) AS actions,
       count(errorcode) AS failed
FROM rows
WHERE readonly = 'false' AND identity_type IN ('IAMUser', 'AssumedRole') AND (mfa IS NULL OR mfa <> 'true')
  AND principal IS NOT NULL
GROUP BY ALL
