-- Identities on their first day in the trail.
WITH rows AS ({audit_search_rows}),
daily AS (
    SELECT principal, year, month, day, min(identity_type COLLATE "C") AS identity_type, count(*) AS calls,
           count(DISTINCT recipientaccountid) AS accounts
    FROM rows WHERE principal IS NOT NULL GROUP BY ALL
)
SELECT principal, year, month, day, identity_type, calls, accounts FROM daily
QUALIFY row_number() OVER (PARTITION BY principal ORDER BY year, month, day) = 1
