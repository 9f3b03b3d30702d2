-- The ten most downloaded keys of each bucket.
WITH rows AS ({storage_search_rows}),
agg AS (
    SELECT bucket, key, count(*) AS downloads, count(*) FILTER (WHERE httpstatus IN ('200', '206')) AS ok_downloads,
           CAST(sum(bytessent) AS BIGINT) AS bytes_sent
    FROM rows WHERE operation = 'REST.GET.OBJECT' AND bucket IS NOT NULL AND key IS NOT NULL AND key <> '-'
    GROUP BY bucket, key
)
SELECT *, CAST(row_number() OVER (PARTITION BY bucket ORDER BY downloads DESC, key COLLATE "C") AS INTEGER) AS rank
FROM agg QUALIFY rank <= 10
