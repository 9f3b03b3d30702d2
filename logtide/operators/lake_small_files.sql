-- Table partitions with at least two files under 1 MiB.
WITH counted AS ({lake_partition_objects})
SELECT table_name, year, month, day, hour, count(*) AS files,
       count(*) FILTER (WHERE size_bytes < 1048576) AS small_files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       sum(size_bytes) / count(*) AS avg_file_bytes
FROM counted WHERE table_name <> 'digest' GROUP BY ALL
HAVING count(*) FILTER (WHERE size_bytes < 1048576) >= 2
