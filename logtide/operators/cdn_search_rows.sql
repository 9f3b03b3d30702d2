-- CDN search rows computed straight from the delivered lines (reference for the CDN conversion).
WITH keyed AS (
    SELECT line,
           regexp_extract(file_key, '^cloudfronts/[^.]*\.([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})\.',
                          ['y', 'm', 'd', 'h']) AS k
    FROM cdn_log_lines
    WHERE NOT starts_with(line, '#')
), hours AS (
    SELECT line, k.y AS year, k.m AS month, k.d AS day, k.h AS hour
    FROM keyed
    WHERE k.y <> '' AND try_strptime(k.y || '-' || k.m || '-' || k.d || ' ' || k.h, '%Y-%m-%d %H') IS NOT NULL
), fields AS (
    SELECT year, month, day, hour,
           list_transform(string_split(line, chr(9)), lambda x: nullif(x, '\N')) AS f
    FROM hours
)
SELECT
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[1] AS DATE) END AS date,
    f[2] AS time, f[3] AS location,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_extract(f[4], '^[+-]?[0-9]+') AS BIGINT) END AS bytes,
    f[5] AS requestip, f[6] AS method, f[7] AS host, f[8] AS uri,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_extract(f[9], '^[+-]?[0-9]+') AS INTEGER) END AS status,
    f[10] AS referrer, f[11] AS useragent, f[12] AS querystring, f[13] AS cookie, f[14] AS resulttype,
    f[15] AS requestid, f[16] AS hostheader, f[17] AS requestprotocol,
    CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_extract(f[18], '^[+-]?[0-9]+') AS BIGINT) END AS requestbytes,
    CASE WHEN regexp_full_match(f[19], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(f[19] AS FLOAT) END AS timetaken,
    f[20] AS xforwardedfor, f[21] AS sslprotocol, f[22] AS sslcipher, f[23] AS responseresulttype,
    f[24] AS httpversion, f[25] AS filestatus,
    CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_extract(f[26], '^[+-]?[0-9]+') AS INTEGER) END AS encryptedfields,
    year, month, day, hour
FROM fields
