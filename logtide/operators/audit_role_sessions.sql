-- Per assumed role: sessions, calls, addresses, MFA calls and accounts.
WITH rows AS ({audit_search_rows})
SELECT issuer AS role_arn, count(DISTINCT principal) AS sessions, count(*) AS calls,
       count(DISTINCT sourceipaddress) AS source_ips, count(*) FILTER (WHERE mfa = 'true') AS mfa_calls,
       count(DISTINCT accountid) AS accounts
FROM rows WHERE identity_type = 'AssumedRole' AND issuer IS NOT NULL GROUP BY issuer
