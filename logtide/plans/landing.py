"""From delivered files to queryable tables.

Each run moves the files that lie in the landing bucket to the raw tier, then converts and rolls
up every hour that got a file, from all files of that hour. A log keeps what was planned, what was
moved and what can be read. A plan is logged before any file moves, so a run that was stopped is
finished by the next one.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.keys import target_key, with_key_hour
from logtide.operators.landing import LOG_FAMILIES
from logtide.plans.families import FAMILIES, LakeRoots
from logtide.plans.objects import relocate_objects
from logtide.plans.refresh import hourly_refresh, refresh_report
from logtide.plans.tables import register_partitions
from logtide.schemas import HOUR_COLUMNS
from logtide.sources.audit import audit_records
from logtide.sources.files import FileSystem
from logtide.sources.stored import check_files, stored_documents, stored_lines

FILE = ("family", *HOUR_COLUMNS, "target_key")
COPIED = "status in ('copied', 'already_copied')"
_FILE_SCHEMA = ", ".join(f"{c} string" for c in FILE)


def landing_plan(listing: DataFrame) -> DataFrame:
    """Where each listed object (``object_key``) goes; of objects that share a target, only the smallest key moves."""
    routed = with_key_hour(listing.select("object_key"), "object_key")
    target = target_key(*[F.col(c) for c in ("family", "object_key", *HOUR_COLUMNS)], F.lit(None).cast("string"))
    routed = routed.select(F.col("object_key").alias("key"), "family", *HOUR_COLUMNS, target.alias("target_key"))
    return routed.groupBy("target_key").agg(F.min_by(F.struct("key", "family", *HOUR_COLUMNS), "key").alias("first")).select(
        "first.*", "target_key")


def _logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).drop("run") if FileSystem(spark).exists(path) else spark.createDataFrame([], schema)


def _checked(files: DataFrame, root: str) -> DataFrame:
    """The files with ``readable``; an audit file must also hold a document with records."""
    data = check_files(files, root)
    documents = stored_documents(data.where("readable and family = 'cloudtrail'").drop("readable"), root)
    return data.where("not readable or family != 'cloudtrail'").unionByName(
        documents.select(*FILE, audit_records(F.col("body")).isNotNull().alias("readable")))


def load_landing_files(spark: SparkSession, listing: DataFrame, landing_root: str, roots: LakeRoots, log: str,
                       database: str | None = None) -> DataFrame:
    """Copy the listed landing objects (``object_key``) into the lake and bring its tables up to date.

    Returns one row per family and hour that has ever got a file: ``files``, ``unreadable_files``
    (damaged, cut short, or audit files without records; they stay where they are and give no
    rows), ``search_rows`` and ``rollup_groups``. Unrecognized keys are quarantined and digests stored
    unread. Objects whose target is taken stay in the landing bucket. Running it again
    without new files changes nothing. One row per hour is gathered on the driver.
    """
    run = uuid.uuid4().hex
    plan_schema = f"key string, {_FILE_SCHEMA}"
    moves = _logged(spark, f"{log}/moves", f"{plan_schema}, status string")
    left_over = _logged(spark, f"{log}/plans", plan_schema).join(moves, ["key", "target_key"], "left_anti")
    plan = landing_plan(listing).select("key", *FILE).unionByName(left_over.select("key", *FILE)).distinct()
    # Copied files stay in the landing bucket until its owner removes them; they are not read again.
    plan = plan.join(moves.where(COPIED), ["key", "target_key"], "left_anti").select("key", *FILE)
    plan.write.parquet(f"{log}/plans/run={run}")
    relocate_objects(spark, spark.read.schema(plan_schema).parquet(f"{log}/plans/run={run}"), landing_root, roots.partitioned,
                     f"{log}/moves/run={run}")
    moved = spark.read.parquet(f"{log}/moves/run={run}").where(
        F.expr(COPIED) & F.col("family").isin(*LOG_FAMILIES)).select(*FILE)
    known = _logged(spark, f"{log}/files", f"{_FILE_SCHEMA}, readable boolean")
    _checked(moved.join(known, "target_key", "left_anti").select(*FILE), roots.partitioned).write.parquet(f"{log}/files/run={run}")
    files = _logged(spark, f"{log}/files", f"{_FILE_SCHEMA}, readable boolean")
    # Hours whose tables may lack a file: those of this run, and of earlier ones that were not finished.
    done = _logged(spark, f"{log}/done", "family string, year string, month string, day string, hour string, files long")
    counts = files.groupBy("family", *HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("files"),
                                                        F.count_if(~F.col("readable")).alias("unreadable_files"))
    due = counts.join(done, ["family", *HOUR_COLUMNS, "files"], "left_anti").select("family", *HOUR_COLUMNS, "files").collect()
    for family in sorted({r["family"] for r in due}):
        hours = [tuple(r[c] for c in HOUR_COLUMNS) for r in due if r["family"] == family]
        own = files.where((F.col("family") == family) & F.col("readable")).join(
            F.broadcast(spark.createDataFrame(hours, ", ".join(f"{c} string" for c in HOUR_COLUMNS))), list(HOUR_COLUMNS))
        if database:
            register_partitions(spark, f"{database}.{FAMILIES[family].raw_table}", hours, roots.raw(family))
        read = stored_documents if family == "cloudtrail" else stored_lines
        hourly_refresh(spark, {family: read(own.select("target_key", *HOUR_COLUMNS), roots.partitioned)}, roots, hours,
                       database=database)
    if due:
        spark.createDataFrame(due, done.schema).write.parquet(f"{log}/done/run={run}")
    every = [tuple(r) for r in counts.select("family", *HOUR_COLUMNS).collect()]
    reports = [refresh_report(spark, roots, f, [r[1:] for r in every if r[0] == f]) for f in sorted({r[0] for r in every})]
    rows = functools.reduce(DataFrame.unionByName, reports) if reports else counts.selectExpr(
        "family", *HOUR_COLUMNS, "0L as search_rows", "0L as rollup_groups")
    found = counts.join(rows, ["family", *HOUR_COLUMNS], "left")
    return found.select("family", *HOUR_COLUMNS, "files", "unreadable_files",
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("search_rows", "rollup_groups")])
