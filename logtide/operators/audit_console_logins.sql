-- Daily console sign-ins per identity.
WITH rows AS ({audit_search_rows})
SELECT principal, year, month, day, count(*) AS attempts,
       count(*) FILTER (WHERE json_extract_string(responseelements, '$.ConsoleLogin') = 'Success') AS successes,
       count(*) FILTER (WHERE json_extract_string(responseelements, '$.ConsoleLogin') = 'Failure') AS failures,
       count(*) FILTER (WHERE json_extract_string(additionaleventdata, '$.MFAUsed') = 'No') AS without_mfa
FROM rows WHERE eventname = 'ConsoleLogin' GROUP BY ALL
