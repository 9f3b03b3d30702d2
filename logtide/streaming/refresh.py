"""Keeping the search and rollup tiers current as files land.

Each micro-batch of notifications is routed; every (family, hour) that a
log file landed in is recomputed from its raw input with the hourly job,
late files included. No window state is kept: an hour is simply rebuilt,
which also honours the rule that a row's hour is its file's hour. The
outcome of every recomputation is appended to a refresh log keyed by batch
id (rewritten, not duplicated, if a batch is replayed after a restart), and
the current state of an hour is its latest log entry.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.partitions import Hour, utc_range
from logtide.operators.landing import LOG_FAMILIES, move_plan
from logtide.plans.families import LakeRoots
from logtide.plans.refresh import hourly_refresh, refresh_report
from logtide.schemas import HOUR_COLUMNS
from logtide.sources.files import FileSystem
from logtide.streaming.ingest import notification_stream

# A family's raw input for a set of hours (the reader prunes to those hours where it can).
SourceReader = Callable[[list[Hour]], DataFrame]

_REPORT = ("family string, year string, month string, day string, hour string, search_rows bigint, "
           "rollup_groups bigint, rollup_count bigint")


def touched_hours(plan: DataFrame) -> dict[str, list[Hour]]:
    """Distinct hours per log family among a batch's routed records (a small partition list)."""
    rows = (plan.where(F.col("family").isin(*LOG_FAMILIES)).select("family", *HOUR_COLUMNS).distinct().collect())
    out: dict[str, list[Hour]] = {}
    for r in rows:
        out.setdefault(r["family"], []).append((r["year"], r["month"], r["day"], r["hour"]))
    return {k: sorted(v) for k, v in out.items()}


def refresh_batch(spark: SparkSession, plan: DataFrame, batch_id: int, readers: Mapping[str, SourceReader],
                  roots: LakeRoots, log_path: str, as_of: dt.datetime | None = None) -> None:
    """Recompute every hour the batch touched and record the outcome under this batch id."""
    hours = touched_hours(plan)
    if not hours:
        return
    if as_of is None:
        received = utc_range(plan, F.col("received_at"))
        as_of = received[1] if received else None
    reports = []
    for family, fam_hours in hours.items():
        source = readers[family](fam_hours)
        hourly_refresh(spark, {family: source}, roots, fam_hours, as_of)
        # What is stored now, which for an hour past retention is what it held before.
        report = refresh_report(spark, roots, family, fam_hours)
        requested = spark.createDataFrame([(family, *h) for h in fam_hours],
                                          "family string, year string, month string, day string, hour string")
        reports.append(requested.join(report, ["family", *HOUR_COLUMNS], "left").select(
            "family", *HOUR_COLUMNS,
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("search_rows", "rollup_groups", "rollup_count")]))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    (out.withColumns({"batch_id": F.lit(batch_id), "written_at": F.lit(time.time_ns())})
     .write.mode("append").partitionBy("batch_id", "written_at").parquet(log_path))


def refresh_stream(spark: SparkSession, notifications: str, readers: Mapping[str, SourceReader], roots: LakeRoots,
                   log_path: str, checkpoint: str, files_per_batch: int | None = None,
                   available_now: bool = True, as_of: dt.datetime | None = None):
    """Start the refresh query over arriving notifications; returns the query."""
    plan = move_plan(notification_stream(spark, notifications, files_per_batch))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, readers, roots, log_path, as_of)

    writer = plan.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def current_state(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest recorded outcome of every (family, hour) the stream has refreshed."""
    if not FileSystem(spark).exists(log_path):
        return spark.createDataFrame([], _REPORT)
    log = spark.read.parquet(log_path)
    w = Window.partitionBy("family", *HOUR_COLUMNS).orderBy(F.desc("batch_id"), F.desc("written_at"))
    return log.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        "family", *HOUR_COLUMNS, "search_rows", "rollup_groups", "rollup_count")

