-- The lake's own bucket access logs parsed straight from the delivered lines (no hour partition).
WITH hours AS (
    SELECT line,
           regexp_full_match(line, '([^ ]*) ([^ ]*) \[(.*?)\] ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) "([^ ]*) ([^ ]*) (- |[^ ]*)" (-|[0-9]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*") ([^ ]*)(?: ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*))?.*') AS ok,
           regexp_extract(line, '^([^ ]*) ([^ ]*) \[(.*?)\] ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) "([^ ]*) ([^ ]*) (- |[^ ]*)" (-|[0-9]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*") ([^ ]*)(( ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*))?)',
                          ['c1','c2','c3','c4','c5','c6','c7','c8','c9','c10','c11','c12','c13','c14','c15','c16','c17','c18','c19','c20','tail','t0','c21','c22','c23','c24','c25','c26']) AS g
    FROM lake_access_lines
)
SELECT
    CASE WHEN ok THEN g.c1 END AS bucketowner, CASE WHEN ok THEN g.c2 END AS bucket,
    CASE WHEN ok THEN g.c3 END AS requestdatetime, CASE WHEN ok THEN g.c4 END AS remoteip,
    CASE WHEN ok THEN g.c5 END AS requester, CASE WHEN ok THEN g.c6 END AS requestid,
    CASE WHEN ok THEN g.c7 END AS operation, CASE WHEN ok THEN g.c8 END AS key,
    CASE WHEN ok THEN g.c9 END AS requesturi_operation, CASE WHEN ok THEN g.c10 END AS requesturi_key,
    CASE WHEN ok THEN g.c11 END AS requesturi_httpprotoversion, CASE WHEN ok THEN g.c12 END AS httpstatus,
    CASE WHEN ok THEN g.c13 END AS errorcode,
    CASE WHEN ok AND regexp_full_match(g.c14, '[0-9]+') THEN try_cast(g.c14 AS BIGINT) END AS bytessent,
    CASE WHEN ok AND regexp_full_match(g.c15, '[0-9]+') THEN try_cast(g.c15 AS BIGINT) END AS objectsize,
    CASE WHEN ok THEN g.c16 END AS totaltime, CASE WHEN ok THEN g.c17 END AS turnaroundtime,
    CASE WHEN ok THEN g.c18 END AS referrer, CASE WHEN ok THEN g.c19 END AS useragent,
    CASE WHEN ok THEN g.c20 END AS versionid,
    CASE WHEN ok AND g.tail <> '' THEN g.c21 END AS hostid, CASE WHEN ok AND g.tail <> '' THEN g.c22 END AS sigv,
    CASE WHEN ok AND g.tail <> '' THEN g.c23 END AS ciphersuite, CASE WHEN ok AND g.tail <> '' THEN g.c24 END AS authtype,
    CASE WHEN ok AND g.tail <> '' THEN g.c25 END AS endpoint, CASE WHEN ok AND g.tail <> '' THEN g.c26 END AS tlsversion
FROM hours
