"""Object-created notifications: flattening, routing into move plans, and arrival reports.

A notification message carries one to ten records, each naming a landed
object. Routing is a single projection (no shuffle): classify the decoded
key by the first family pattern it matches, derive its hour from the key,
and build the copy source and target key. Keys that match no family are
quarantined under ``unrecognized/``, stamped with the hour they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.keys import target_key, with_key_hour
from logtide.functions.parsing import percent_decode
from logtide.functions.partitions import partition_hour_start
from logtide.operators.quantiles import quantiles
from logtide.schemas import HOUR_COLUMNS, NOTIFICATION_BODY

LOG_FAMILIES = ("cloudfront", "s3access", "cloudtrail")


def read_notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/landing_notifications.parquet")


def object_records(messages: DataFrame) -> DataFrame:
    """One row per record of each message: message id, arrival time, bucket, decoded key, size.

    Messages without ``Records`` (test messages) give no rows; redelivered
    messages give their rows again. Keys arrive URL-encoded with ``+`` for
    space and are decoded, or kept as given when they do not decode.
    """
    body = F.from_json(F.col("body"), NOTIFICATION_BODY)
    recs = messages.select("message_id", "received_at", F.explode(body["Records"]).alias("r"))
    staged = recs.select("message_id", "received_at", F.col("r.s3.bucket.name").alias("bucket"),
                         F.col("r.s3.object.key").alias("__raw"), F.col("r.s3.object.size").alias("size"))
    # The decoded key is computed once here; an explode below keeps the optimizer
    # from inlining the decoding into each of the many expressions that use the key.
    decoded = staged.select("*", F.explode(F.array(percent_decode(F.col("__raw"), plus_is_space=True))).alias("key"))
    return decoded.select("message_id", "received_at", "bucket", "key", "size")


def route(records: DataFrame) -> DataFrame:
    """Add family, hour partition, copy source and target key to ``(bucket, key, received_at)`` rows."""
    staged = with_key_hour(records, "key").withColumn("hour_end", _hour_end())
    received_hour = F.date_format("received_at", "yyyy-MM-dd-HH")
    target = target_key(F.col("family"), F.col("key"), *[F.col(c) for c in HOUR_COLUMNS], received_hour)
    return staged.select(
        "*", F.concat(F.col("bucket"), F.lit("/"), F.col("key")).alias("copy_source"), target.alias("target_key"))


def move_plan(messages: DataFrame) -> DataFrame:
    """The move plan of every notification record, in the plan table's column order."""
    routed = route(object_records(messages))
    return routed.select("message_id", "received_at", "bucket", "key", "family", *HOUR_COLUMNS,
                         "copy_source", "target_key")


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Objects announced by more than one record, with distinct messages and arrival span."""
    return records.groupBy("bucket", "key").agg(
        F.count(F.lit(1)).alias("notices"), F.count_distinct("message_id").alias("messages"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    ).where(F.col("notices") > 1)


def _hour_end() -> Column:
    """End of the record's partition hour (NULL for unrecognized keys)."""
    return F.timestamp_add("HOUR", F.lit(1), partition_hour_start())


def files_per_hour(plan: DataFrame) -> DataFrame:
    """Records, distinct files, bytes and messages announced per family and hour.

    Bytes count each distinct file once, at the largest size announced for it.
    """
    # Unrecognized records are grouped too and dropped after aggregating, so
    # no row filter is pushed down into the key classification.
    per_file = plan.groupBy("family", *HOUR_COLUMNS, "bucket", "key").agg(
        F.count(F.lit(1)).alias("records"), F.max("size").alias("size"))
    files = per_file.groupBy("family", *HOUR_COLUMNS).agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    messages = plan.groupBy("family", *HOUR_COLUMNS).agg(F.count_distinct("message_id").alias("messages"))
    out = files.join(messages, ["family", *HOUR_COLUMNS]).where(F.col("family") != "unrecognized")
    return out.select("family", *HOUR_COLUMNS, F.col("records").cast("bigint"), "files", "bytes", "messages")


def arrival_lag(plan: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles and exact maximum of seconds from hour end to arrival, per family."""
    lag = F.unix_seconds("received_at") - F.unix_seconds("hour_end")
    base = plan.select("family", lag.alias("lag"))
    q = quantiles(base, ["family"], "lag", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], accuracy)
    top = base.groupBy("family").agg(F.max("lag").alias("max_lag"))
    out = q.join(top, "family").where(F.col("family").isin(*LOG_FAMILIES))
    return out.select("family", F.col("samples").alias("records"), F.col("max_lag").cast("bigint"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p95", "p99")])


def late_file_hours(plan: DataFrame, grace_minutes: int = 20) -> DataFrame:
    """Hours with files announced after the hour's scheduled conversion (hour end plus grace)."""
    deadline = F.timestamp_add("MINUTE", F.lit(grace_minutes), F.col("hour_end"))
    flagged = plan.select("family", *HOUR_COLUMNS, "key", "received_at",
                          (F.col("received_at") > deadline).alias("__late"))
    late_key = F.when(F.col("__late"), F.col("key"))
    late_time = F.when(F.col("__late"), F.col("received_at"))
    out = flagged.groupBy("family", *HOUR_COLUMNS).agg(
        F.count_distinct(late_key).alias("late_files"), F.min(late_time).alias("first_late"),
        F.max(late_time).alias("last_late"))
    return out.where(F.col("family").isin(*LOG_FAMILIES) & (F.col("late_files") > 0))
