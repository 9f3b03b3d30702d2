"""Hourly rollups: the aggregated tier of each log family.

Each rollup groups the search tier by the hour partition columns plus the
family's keys, so one job rolls up any number of hours. NULL keys form
groups of their own and ``count`` includes rows with NULL measures. The
aggregation is partial on the map side (Spark's hash aggregate), so only
one row per group and task crosses the shuffle, which keeps hot keys
(a host or bucket with a third of all rows) cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.schemas import DAY_COLUMNS, HOUR_COLUMNS


def cdn_rollup(rows: DataFrame, period: tuple[str, ...] = HOUR_COLUMNS) -> DataFrame:
    """Requests, bytes and latency statistics per period, host, URI and status.

    ``timetaken`` is widened to double before min, max, mean and sample
    standard deviation, all of which ignore NULLs.
    """
    t = F.col("timetaken").cast("double")
    return rows.groupBy(*period, "host", "uri", "status").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("bytes").alias("total_bytes"),
        F.min(t).alias("min_time"),
        F.max(t).alias("max_time"),
        F.avg(t).alias("avg_time"),
        F.stddev_samp(t).alias("stddev_time"),
    )


def cdn_hourly_rollup(rows: DataFrame) -> DataFrame:
    """The CDN aggregated tier: columns in table order, partition columns last."""
    out = cdn_rollup(rows)
    return out.select("host", "uri", "status", "count", "total_bytes", "min_time", "max_time",
                      "avg_time", "stddev_time", *HOUR_COLUMNS)


def cdn_daily_rollup(rows: DataFrame) -> DataFrame:
    """The same measures per day.

    Computed from the day's rows, not from stored hourly rows: mean and
    standard deviation do not combine from rounded hourly values, and one
    pass over the day is as cheap as a second pass over the hourly rollup.
    """
    out = cdn_rollup(rows, DAY_COLUMNS)
    return out.select("host", "uri", "status", *DAY_COLUMNS, "count", "total_bytes", "min_time",
                      "max_time", "avg_time", "stddev_time")


def access_hourly_rollup(rows: DataFrame) -> DataFrame:
    """Object-storage requests per hour, bucket and HTTP status (kept as text)."""
    return (rows.groupBy(*HOUR_COLUMNS, "bucket", "httpstatus")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("bucket").alias("bucket_name"), F.col("httpstatus").alias("status"), "count",
                    *HOUR_COLUMNS))


def audit_hourly_rollup(rows: DataFrame) -> DataFrame:
    """Audit events per hour, service and region."""
    return (rows.groupBy(*HOUR_COLUMNS, "eventsource", "awsregion")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("eventsource", "awsregion", "count", *HOUR_COLUMNS))
