"""Conversion to the search tier, rollup to the aggregated tier, and the hourly job.

All jobs take a set of hours (``None`` for every hour in the input) and do
one write per family and tier for the whole set, never a loop over hours.
Each job returns what it reads back from its output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.partitions import Hour, partition_hour_start
from logtide.plans.families import FAMILIES, RETENTION_DAYS, LakeRoots
from logtide.plans.tables import read_hours, replace_hours
from logtide.schemas import HOUR_COLUMNS

FAMILY_ORDER = ("cloudfront", "s3access", "cloudtrail")


def read_search(spark: SparkSession, roots: LakeRoots, family: str, hours: Iterable[Hour] | None = None) -> DataFrame:
    """Scan a family's search tier, all of it or some hours."""
    return read_hours(spark, roots.search(family), FAMILIES[family].search_schema, hours)


def read_rollup(spark: SparkSession, roots: LakeRoots, family: str, hours: Iterable[Hour] | None = None) -> DataFrame:
    """Scan a family's aggregated tier, all of it or some hours."""
    return read_hours(spark, roots.rollup(family), FAMILIES[family].rollup_schema, hours)


def retention_cutoff(as_of: dt.datetime, days: int = RETENTION_DAYS) -> dt.datetime:
    """Start of the oldest UTC day still kept by retention."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    day = (as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=days)).date()
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def _within_retention(as_of: dt.datetime | None, force: bool) -> Column | None:
    if force or as_of is None:
        return None
    return partition_hour_start() >= F.lit(retention_cutoff(as_of))


def convert_hours(spark: SparkSession, family: str, source: DataFrame, roots: LakeRoots,
                  hours: Iterable[Hour] | None = None, table: str | None = None,
                  as_of: dt.datetime | None = None, force: bool = False) -> list[Hour]:
    """Parse a family's delivered input and replace those hours of its search tier.

    ``source`` is the family's raw input (log lines or audit documents). One
    row in, one row out: nothing is cleaned or de-duplicated. Hours past the
    retention of ``as_of`` are skipped unless ``force``. Returns the hours
    written.
    """
    fam = FAMILIES[family]
    if hours is not None:
        hours = _kept(sorted(set(hours)), as_of, force)
    rows = fam.parse(source)
    keep = _within_retention(as_of, force)
    if keep is not None:
        rows = rows.where(keep)
    rows = rows.select(*[f.name for f in fam.search_schema.fields])
    return replace_hours(spark, rows, roots.search(family), hours, table)


def materialize_rollup(spark: SparkSession, family: str, roots: LakeRoots, hours: Iterable[Hour] | None = None,
                       table: str | None = None) -> list[Hour]:
    """Roll the search tier up into the aggregated tier for the given hours."""
    fam = FAMILIES[family]
    hour_list = None if hours is None else list(hours)
    rollup = fam.rollup(read_search(spark, roots, family, hour_list))
    return replace_hours(spark, rollup, roots.rollup(family), hour_list, table)


def refresh_report(spark: SparkSession, roots: LakeRoots, family: str, hours: Iterable[Hour] | None) -> DataFrame:
    """Per hour with search rows: rows written, rollup groups and the sum of their counts."""
    hour_list = None if hours is None else list(hours)
    search = (read_search(spark, roots, family, hour_list).groupBy(*HOUR_COLUMNS)
              .agg(F.count(F.lit(1)).alias("search_rows")))
    rollup = (read_rollup(spark, roots, family, hour_list).groupBy(*HOUR_COLUMNS)
              .agg(F.count(F.lit(1)).alias("rollup_groups"), F.sum("count").alias("rollup_count")))
    joined = search.join(rollup, list(HOUR_COLUMNS), "left")
    return joined.select(
        F.lit(family).alias("family"), *HOUR_COLUMNS, "search_rows",
        F.coalesce("rollup_groups", F.lit(0)).cast("bigint").alias("rollup_groups"),
        F.coalesce("rollup_count", F.lit(0)).cast("bigint").alias("rollup_count"),
    )


def hourly_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], roots: LakeRoots,
                   hours: Iterable[Hour] | None = None, as_of: dt.datetime | None = None,
                   force: bool = False, database: str | None = None) -> DataFrame:
    """Convert each family's raw hours to the search tier, then roll them up.

    ``sources`` maps family name to its raw input. Every family is tried
    even if one fails; failures are raised together at the end. Requested
    hours without input are cleared in both tiers. Returns one row per
    family and hour that holds search rows after the run.
    """
    hour_list = None if hours is None else sorted(set(hours))
    errors: dict[str, BaseException] = {}
    touched: dict[str, list[Hour]] = {}

    def run_family(family: str) -> list[Hour]:
        fam = FAMILIES[family]
        search_table = f"{database}.{fam.search_table}" if database else None
        rollup_table = f"{database}.{fam.rollup_table}" if database else None
        written = convert_hours(spark, family, sources[family], roots, hour_list, search_table, as_of, force)
        # Roll up what was requested (clearing emptied hours) or, for "all hours", what was written.
        rollup_hours = written if hour_list is None else _kept(hour_list, as_of, force)
        materialize_rollup(spark, family, roots, rollup_hours, rollup_table)
        return rollup_hours

    # Families are independent: their jobs run concurrently on the cluster, each converting before rolling up.
    families = [f for f in FAMILY_ORDER if f in sources]
    with ThreadPoolExecutor(max_workers=max(1, len(families))) as pool:
        futures = {family: pool.submit(run_family, family) for family in families}
        for family, future in futures.items():
            try:
                touched[family] = future.result()
            except Exception as exc:  # every family is attempted before failing
                errors[family] = exc
    if errors:
        raise RuntimeError(f"hourly refresh failed for {sorted(errors)}: {errors}")
    reports = [refresh_report(spark, roots, fam, touched[fam]) for fam in FAMILY_ORDER if fam in touched]
    if not reports:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _kept(hours: list[Hour], as_of: dt.datetime | None, force: bool) -> list[Hour]:
    if force or as_of is None:
        return hours
    cutoff = retention_cutoff(as_of)
    from logtide.functions.partitions import hour_start
    return [h for h in hours if hour_start(h) >= cutoff]


_REPORT_SCHEMA = ("family string, year string, month string, day string, hour string, "
                  "search_rows bigint, rollup_groups bigint, rollup_count bigint")
