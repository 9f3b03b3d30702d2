-- Audit events computed straight from the delivered documents (the fields the reports use).
WITH files AS (
    SELECT body,
           regexp_extract(file_key, '^cloudtrail/AWSLogs/[^/]*/CloudTrail/[^/]*/([0-9]{4})/([0-9]{2})/([0-9]{2})/.*[0-9]{8}T([0-9]{2})',
                          ['y', 'm', 'd', 'h']) AS k
    FROM audit_log_files
    WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
), events AS (
    SELECT k.y AS year, k.m AS month, k.d AS day, k.h AS hour,
           unnest(from_json(body, '{"Records":[{"eventTime":"VARCHAR","eventSource":"VARCHAR","eventName":"VARCHAR",
               "awsRegion":"VARCHAR","sourceIPAddress":"VARCHAR","userAgent":"VARCHAR","errorCode":"VARCHAR","requestID":"VARCHAR",
               "eventID":"VARCHAR","readOnly":"VARCHAR","recipientAccountId":"VARCHAR","requestParameters":"JSON",
               "responseElements":"JSON","additionalEventData":"JSON",
               "userIdentity":{"type":"VARCHAR","arn":"VARCHAR","accountId":"VARCHAR","accessKeyId":"VARCHAR",
                   "sessionContext":{"attributes":{"mfaAuthenticated":"VARCHAR"},"sessionIssuer":{"arn":"VARCHAR"}}},
               "resources":[{"ARN":"VARCHAR","type":"VARCHAR"}]}]}').Records) AS e
    FROM files
    WHERE k.y <> '' AND try_strptime(k.y || '-' || k.m || '-' || k.d || ' ' || k.h, '%Y-%m-%d %H') IS NOT NULL
)
SELECT year, month, day, hour,
       e.eventTime AS eventtime, try_strptime(e.eventTime, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS ts,
       e.eventSource AS eventsource, e.eventName AS eventname, e.awsRegion AS awsregion,
       e.sourceIPAddress AS sourceipaddress, e.userAgent AS useragent, e.errorCode AS errorcode, e.requestID AS requestid, e.eventID AS eventid,
       e.readOnly AS readonly, e.recipientAccountId AS recipientaccountid, e.requestParameters AS requestparameters,
       e.responseElements AS responseelements, e.additionalEventData AS additionaleventdata,
       e.userIdentity.type AS identity_type, e.userIdentity.arn AS principal, e.userIdentity.accountId AS accountid,
       e.userIdentity.accessKeyId AS accesskeyid,
       e.userIdentity.sessionContext.attributes.mfaAuthenticated AS mfa,
       e.userIdentity.sessionContext.sessionIssuer.arn AS issuer, e.resources AS resources
FROM events
