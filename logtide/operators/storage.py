"""Reports over object-storage access search rows.

Unparsed lines are rows of NULLs; reports that group on a column keep them
as a NULL group, and reports that need a value filter them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.parsing import access_log_time
from logtide.operators.cdn import top_per_group
from logtide.schemas import DAY_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _is_error() -> Column:
    return F.col("errorcode").isNotNull() & (F.col("errorcode") != "-")


def requests_by_operation(rows: DataFrame) -> DataFrame:
    """Daily requests, errors and bytes sent per bucket and operation."""
    return rows.groupBy("bucket", "operation", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"), _count_if(_is_error()).alias("errors"),
        F.sum("bytessent").alias("bytes_sent"))


def error_codes(rows: DataFrame) -> DataFrame:
    """Daily error codes per bucket and status, with distinct requesters."""
    return rows.where(_is_error()).groupBy("bucket", "errorcode", "httpstatus", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("requester").alias("requesters"))


def requester_traffic(rows: DataFrame) -> DataFrame:
    """Per requester: requests, bytes sent, buckets touched and first and last request time."""
    ts = access_log_time(F.col("requestdatetime"))
    return rows.where(F.col("requester").isNotNull()).groupBy("requester").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytessent").alias("bytes_sent"),
        F.count_distinct("bucket").alias("buckets"), F.min(ts).alias("first_request"),
        F.max(ts).alias("last_request"))


def top_keys(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most downloaded keys of each bucket; ties by key in byte order."""
    key = F.col("key")
    counts = (rows.where((F.col("operation") == "REST.GET.OBJECT") & F.col("bucket").isNotNull()
                         & key.isNotNull() & (key != "-"))
              .groupBy("bucket", "key").agg(
                  F.count(F.lit(1)).alias("downloads"),
                  _count_if(F.col("httpstatus").isin("200", "206")).alias("ok_downloads"),
                  F.sum("bytessent").alias("bytes_sent")))
    out = top_per_group(counts, "bucket", [F.col("downloads").desc(), F.col("key").asc()], k)
    return out.select("bucket", "key", "downloads", "ok_downloads", "bytes_sent", F.col("rank").cast("int"))


def latency_stats(rows: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 and maximum of total time (ms) per bucket and operation.

    ``percentile_disc`` keeps one counter per distinct latency value and
    merges partial maps, so a hot bucket's rows are not gathered in one task.
    """
    ms = F.when(F.col("totaltime").rlike(r"^[0-9]+$"), F.col("totaltime").try_cast("bigint"))
    base = rows.select("bucket", "operation", ms.alias("ms")).where(F.col("ms").isNotNull())
    out = base.groupBy("bucket", "operation").agg(
        F.count(F.lit(1)).alias("samples"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY ms)").alias("p90"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY ms)").alias("p99"),
        F.max("ms").alias("max_ms"))
    return out.select("bucket", "operation", "samples", F.col("p50").cast("bigint"), F.col("p90").cast("bigint"),
                      F.col("p99").cast("bigint"), "max_ms")


def anonymous_access(rows: DataFrame) -> DataFrame:
    """Daily unauthenticated requests per bucket: served, denied, clients and bytes served."""
    served = (F.col("operation").isin("REST.GET.OBJECT", "WEBSITE.GET.OBJECT")
              & F.col("httpstatus").isin("200", "206"))
    return rows.where(F.col("requester") == "-").groupBy("bucket", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"), _count_if(served).alias("served"),
        _count_if(F.col("httpstatus") == "403").alias("denied"), F.count_distinct("remoteip").alias("clients"),
        F.sum(F.when(served, F.col("bytessent"))).alias("bytes_sent"))


def tls_posture(rows: DataFrame) -> DataFrame:
    """Requests and distinct requesters per bucket, TLS version, signature version and auth type."""
    return rows.groupBy("bucket", "tlsversion", "sigv", "authtype").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("requester").alias("requesters"))


def requester_daily_activity(rows: DataFrame) -> DataFrame:
    """Per requester and day: requests, running total, active days so far and whether it is new."""
    daily = rows.where(F.col("requester").isNotNull()).groupBy("requester", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("requester").orderBy(*DAY_COLUMNS)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("requester", *DAY_COLUMNS, "requests",
                        F.sum("requests").over(running).alias("cumulative_requests"),
                        F.row_number().over(w).cast("bigint").alias("active_days"),
                        (F.row_number().over(w) == 1).alias("first_day"))


def _valid_request_id(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin("", "-")


def audit_request_match(access: DataFrame, audit: DataFrame) -> DataFrame:
    """Request ids present in both access logs and audit events, with what each side saw.

    Both sides are reduced to one row per request id before the join, so a
    request id repeated many times cannot multiply rows in the join.
    """
    left = access.where(_valid_request_id("requestid")).groupBy("requestid").agg(
        F.count(F.lit(1)).alias("storage_rows"),
        F.array_sort(F.collect_set("bucket")).alias("buckets"),
        F.array_sort(F.collect_set("operation")).alias("operations"))
    right = audit.where(_valid_request_id("requestid")).groupBy("requestid").agg(
        F.count(F.lit(1)).alias("audit_events"),
        F.array_sort(F.collect_set("eventname")).alias("event_names"),
        F.array_sort(F.collect_set("useridentity.arn")).alias("principals"))
    return left.join(right, "requestid").select(
        "requestid", "storage_rows", "audit_events", "buckets", "operations", "event_names", "principals")


def self_access_summary(rows: DataFrame) -> DataFrame:
    """Who reads, writes and deletes in the lake's own buckets."""
    key = F.col("key")
    return rows.groupBy("bucket", "requester", "operation").agg(
        F.count(F.lit(1)).alias("requests"), _count_if(_is_error()).alias("errors"),
        F.sum("bytessent").alias("bytes_sent"),
        F.count_distinct(F.when(key.isNotNull() & (key != "-"), key)).alias("objects"))
