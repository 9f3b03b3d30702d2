"""The hourly schedule: register each hour before it starts, convert and roll it up after it closes.

An hour is converted from the files that have arrived by then. Later files are counted as late; the
refresh stream takes them in.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.partitions import Hour, hour_of, hour_start_col, hours_between, partition_hour_start, utc_range
from logtide.operators.landing import LOG_FAMILIES
from logtide.plans.families import FAMILIES, LakeRoots
from logtide.plans.refresh import hourly_refresh, refresh_report
from logtide.plans.tables import register_partitions
from logtide.schemas import HOUR_COLUMNS

REGISTERED_BEFORE = dt.timedelta(minutes=5)  # the hour starts
CONVERTED_AFTER = dt.timedelta(minutes=20)  # the hour ends


def due_hours(at: dt.datetime) -> tuple[Hour, Hour]:
    """The hour that a run at an instant converts, and the hour that it registers."""
    return hour_of(at - CONVERTED_AFTER - dt.timedelta(hours=1)), hour_of(at + REGISTERED_BEFORE)


def run_schedule(spark: SparkSession, records: DataFrame, sources: Mapping[str, DataFrame], roots: LakeRoots, work: str,
                 database: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Run the schedule for every hour between the first and last file, or for the one due ``at`` an instant.

    ``records`` are routed notifications (``family``, hour, ``key``, ``received_at``), and ``sources`` the
    contents of the files by family, with ``file_key``. Returns one row per family and hour: when it was
    registered and converted, ``files`` that had arrived by then, ``late_files``, ``search_rows`` and
    ``rollup_groups``. Hours without files are included. ``work`` is a folder for the list of files.
    """
    start = partition_hour_start()
    converted = start + F.lit(dt.timedelta(hours=1) + CONVERTED_AFTER)
    arrivals = records.where(F.col("family").isin(*LOG_FAMILIES)).groupBy("family", *HOUR_COLUMNS, "key").agg(
        F.min("received_at").alias("arrived"))
    arrivals.withColumn("on_time", F.col("arrived") <= converted).write.parquet(work)
    files = spark.read.parquet(work)
    if at is None:
        bounds = utc_range(files, start)
        hours = hours_between(*map(hour_of, bounds)) if bounds else []
        registered = hours
    else:
        due, coming = due_hours(at)
        hours, registered = [due], [coming]
    if database:
        for family in LOG_FAMILIES:
            register_partitions(spark, f"{database}.{FAMILIES[family].raw_table}", registered, roots.raw(family))
    in_time = files.where("on_time").select("family", F.col("key").alias("file_key"))
    arrived = {family: source.join(in_time.where(F.col("family") == family), "file_key", "left_semi")
               for family, source in sources.items()}
    hourly_refresh(spark, arrived, roots, hours, database=database)
    grid = spark.createDataFrame(hours, ", ".join(f"{c} string" for c in HOUR_COLUMNS)).select(
        F.explode(F.lit(list(LOG_FAMILIES))).alias("family"), *HOUR_COLUMNS)
    counts = files.groupBy("family", *HOUR_COLUMNS).agg(F.count_if("on_time").alias("files"), F.count_if(~F.col("on_time")).alias("late_files"))
    reports = functools.reduce(DataFrame.unionByName, [refresh_report(spark, roots, family, hours) for family in sources])
    key = ["family", *HOUR_COLUMNS]
    return grid.join(counts, key, "left").join(reports, key, "left").select(
        *key, (hour_start_col(*[F.col(c) for c in HOUR_COLUMNS]) - F.lit(REGISTERED_BEFORE)).alias("registered_at"),
        converted.alias("converted_at"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "late_files", "search_rows", "rollup_groups")])
