"""Reports over a listing of the lake's stored objects (key, bucket, size, time).

A listing can hold billions of keys; every report is a projection plus a
grouping on the key's parsed parts, so it runs as a normal distributed
aggregation. The key grammar is the one the writers produce:
``<table root>/year=YYYY/month=MM/day=DD/hour=HH/<file>``, in converted tables
with a folder ``run=<id>`` before the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.parsing import base_name
from logtide.functions.partitions import hour_start_col, utc_range

# Table roots (relative to their bucket) and the table each one holds.
TABLE_ROOTS = {
    "cloudfronts/raw": "cloudfront_raw",
    "s3buckets/raw": "s3buckets_raw",
    "cloudtrail/raw": "cloudtrail_raw",
    "cloudfronts/search": "cloudfront_search",
    "s3buckets/search": "s3buckets_search",
    "cloudtrail/trail": "cloudtrail_search",
    "cloudfronts/aggregated": "cloudfront_aggregated",
    "s3buckets/aggregated": "s3buckets_aggregated",
    "cloudtrail/aggregated": "cloudtrail_aggregated",
}
RAW_TABLES = ("cloudfront_raw", "s3buckets_raw", "cloudtrail_raw")
DIGEST_ROOT = "cloudtrail/digest"
SMALL_FILE_BYTES = 1 << 20

# Roots that retention expires, with the bucket each lives in.
RETENTION_ROOTS = {
    "cloudfronts/raw": "partitioned-logs-lake",
    "s3buckets/raw": "partitioned-logs-lake",
    "cloudfronts/search": "optimized-logs-lake",
    "s3buckets/search": "optimized-logs-lake",
}

_PARTITIONED = r"^(.+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/(?:run=[^/]+/)?([^/]+)$"


def read_lake_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/lake_objects.parquet")


def _is_marker(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def partition_objects(objects: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """Objects that count for a table partition, with ``table_name``, ``root`` and hour parts.

    An object counts when its key is a known root, a real
    ``year=/month=/day=/hour=`` partition and a base name that is not a
    marker (starting with ``_`` or ``.``). The key is parsed by one regex
    into a separator-joined record, and non-counting objects are dropped by
    exploding a zero-or-one element array, so the parse runs once per key.
    """
    roots = TABLE_ROOTS if roots is None else roots
    sep = "\u0000"
    key = F.col("object_key")
    packed = F.regexp_replace(key, "(?s)" + _PARTITIONED.replace("$", "\\z"), sep.join(f"${i}" for i in range(1, 7)))
    safe = F.coalesce(F.instr(key, sep) == 0, F.lit(False))
    staged = objects.select("*", F.when(safe & packed.contains(sep), F.split(packed, sep, -1)).alias("__p"))
    root, y, m, d, h, name = (F.get(F.col("__p"), i) for i in range(6))
    table = F.element_at(F.create_map(*[x for kv in roots.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), root)
    staged = staged.select("*", table.alias("__t"), hour_start_col(y, m, d, h).alias("__hs"))
    ok = (F.col("__p").isNotNull() & F.col("__t").isNotNull() & F.col("__hs").isNotNull()
          & ~_is_marker(F.get(F.col("__p"), 5)))
    fields = F.struct(F.get(F.col("__p"), 0).alias("root"), F.col("__t").alias("table_name"),
                      *[F.get(F.col("__p"), i).alias(c) for i, c in zip((1, 2, 3, 4), ("year", "month", "day", "hour"))])
    kept = staged.select(*objects.columns, F.explode(F.when(ok, F.array(fields))).alias("__k"))
    return kept.select(*objects.columns, *[F.col(f"__k.{c}").alias(c)
                                           for c in ("root", "table_name", "year", "month", "day", "hour")])


def register_partitions_plan(objects: DataFrame) -> DataFrame:
    """Hour partitions each table must register, with location, object count and bytes."""
    counted = partition_objects(objects)
    return counted.groupBy("table_name", "year", "month", "day", "hour", "root").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")).select(
        "table_name", "year", "month", "day", "hour",
        F.format_string("%s/year=%s/month=%s/day=%s/hour=%s/", "root", "year", "month", "day", "hour").alias(
            "location"),
        "objects", "bytes")


def small_files(objects: DataFrame, small_bytes: int = SMALL_FILE_BYTES, min_small: int = 2) -> DataFrame:
    """Partitions holding at least ``min_small`` files under ``small_bytes``: compaction candidates."""
    counted = partition_objects(objects)
    out = counted.groupBy("table_name", "year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") < small_bytes, F.lit(1))).alias("small_files"),
        F.sum("size_bytes").alias("bytes"))
    return out.where(F.col("small_files") >= min_small).withColumn(
        "avg_file_bytes", F.col("bytes") / F.col("files"))


def orphan_objects(objects: DataFrame) -> DataFrame:
    """Objects belonging to no table partition, digest partition or quarantine, with a reason."""
    known_roots = dict(TABLE_ROOTS)
    known_roots[DIGEST_ROOT] = "digest"
    known = partition_objects(objects, known_roots).select("object_key")
    key = F.col("object_key")
    name = base_name(key)
    others = objects.where(~key.startswith("unrecognized/")).join(known, "object_key", "left_anti")
    prefixes = [F.lit(r + "/") for r in known_roots]
    under_root = F.exists(F.array(*prefixes), lambda p: key.startswith(p))
    reason = (F.when((F.col("size_bytes") == 0) | _is_marker(name) | key.contains("_$folder$"), F.lit("marker"))
              .when(key.startswith("query-results/"), F.lit("scratch"))
              .when(under_root, F.lit("bad_partition"))
              .otherwise(F.lit("unknown")))
    return others.select("object_key", "bucket", "size_bytes", reason.alias("reason"))


def partition_gaps(objects: DataFrame) -> DataFrame:
    """Hours in the overall delivery range in which a raw table received no files.

    The range is one small aggregate; the hours of the range are generated
    with ``spark.range`` and each raw table's present hours are removed with
    an anti-join.
    """
    spark = objects.sparkSession
    present = (partition_objects(objects).where(F.col("table_name").isin(*RAW_TABLES))
               .select("table_name", "year", "month", "day", "hour").distinct())
    start = F.try_to_timestamp(F.concat_ws("-", "year", "month", "day", "hour"), F.lit("yyyy-MM-dd-HH"))
    bounds = utc_range(present, start)
    if bounds is None:
        return spark.createDataFrame([], "table_name string, year string, month string, day string, hour string")
    lo, hi = bounds
    n = int((hi - lo).total_seconds() // 3600) + 1
    hours = spark.range(n).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(lo)).alias("ts"))
    hours = hours.select(F.date_format("ts", "yyyy").alias("year"), F.date_format("ts", "MM").alias("month"),
                         F.date_format("ts", "dd").alias("day"), F.date_format("ts", "HH").alias("hour"))
    grid = hours.select(F.explode(F.array(*[F.lit(t) for t in RAW_TABLES])).alias("table_name"),
                        "year", "month", "day", "hour")
    return grid.join(present, ["table_name", "year", "month", "day", "hour"], "left_anti")


# Second part of a family's keys -> tier.
_TIER = {"raw": "raw", "search": "search", "trail": "search", "aggregated": "aggregated", "digest": "digest"}
_DATE_DIR = r"^[^/]*/[^/]*/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"


def storage_by_tier(objects: DataFrame) -> DataFrame:
    """Objects and bytes per bucket, log family, tier and day of the key's date directories."""
    key = F.col("object_key")
    first = F.substring_index(key, "/", 1)
    has_second = F.size(F.split(key, "/", 3)) >= 2
    second = F.when(has_second, F.split(key, "/", 3)[1])
    family = (F.when(key.contains("/") & first.isin("cloudfronts", "s3buckets", "cloudtrail"), first)
              .when(key.startswith("unrecognized/"), F.lit("unrecognized"))
              .otherwise(F.lit("other")))
    tier_map = F.create_map(*[x for kv in _TIER.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    tier = (F.when(family == "unrecognized", F.lit("quarantine"))
            .otherwise(F.coalesce(F.element_at(tier_map, second), F.lit("other"))))
    y, m, d = (F.regexp_extract(key, _DATE_DIR, i) for i in (1, 2, 3))
    valid = key.rlike(_DATE_DIR) & F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd").isNotNull()
    base = objects.select("bucket", family.alias("family"), tier.alias("tier"),
                          F.when(valid, y).alias("year"), F.when(valid, m).alias("month"),
                          F.when(valid, d).alias("day"), "size_bytes")
    return base.groupBy("bucket", "family", "tier", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"))


def expired_day(as_of: dt.datetime, days: int = 90) -> dt.date:
    """The UTC date of ``as_of`` minus ``days`` times 24 hours."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return (as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=days)).date()


_RETENTION_KEY = r"^(.+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"


def retention_selects(as_of: dt.datetime, days: int = 90, mode: str = "exact_day") -> Column:
    """Whether retention expires an object (``bucket``, ``object_key``); never NULL.

    ``exact_day`` selects the one UTC day ``as_of - days``; ``through_day`` that day and every earlier one.
    """
    if mode not in ("exact_day", "through_day"):
        raise ValueError(f"unknown retention mode {mode!r}")
    day = F.lit(expired_day(as_of, days))
    key = F.col("object_key")
    root, *parts = (F.regexp_extract(key, _RETENTION_KEY, i) for i in (1, 2, 3, 4))
    date = F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")
    bucket_of_root = F.element_at(
        F.create_map(*[x for kv in RETENTION_ROOTS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), root)
    selected = (F.col("bucket") == bucket_of_root) & ((date == day) if mode == "exact_day" else (date <= day))
    return F.coalesce(key.rlike(_RETENTION_KEY) & selected, F.lit(False))


def plan_retention(objects: DataFrame, as_of: dt.datetime, days: int = 90, mode: str = "exact_day") -> DataFrame:
    """Objects of the CDN and storage access raw and search tiers that retention expires.

    Audit data, digests, rollups, quarantined files and scratch objects are never selected.
    """
    root, *parts = (F.regexp_extract("object_key", _RETENTION_KEY, i) for i in (1, 2, 3, 4))
    return objects.where(retention_selects(as_of, days, mode)).select(
        "bucket", "object_key", root.alias("root"), *[p.alias(c) for p, c in zip(parts, ("year", "month", "day"))], "size_bytes")
