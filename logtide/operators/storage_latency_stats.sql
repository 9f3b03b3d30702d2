-- Nearest-rank latency percentiles per bucket and operation.
WITH rows AS ({storage_search_rows}),
ms AS (SELECT bucket, operation, CAST(totaltime AS BIGINT) AS v FROM rows
       WHERE regexp_full_match(totaltime, '[0-9]+')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket, operation ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY bucket, operation) AS n FROM ms)
SELECT bucket, operation, max(n) AS samples,
       min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(v) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(v) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99,
       max(v) AS max_ms
FROM ranked GROUP BY bucket, operation
