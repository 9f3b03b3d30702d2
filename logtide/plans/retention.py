"""The daily retention job: expire old raw and search data of CDN and storage access logs.

Audit data, digests, rollups, quarantined and scratch objects are never
selected (see ``plan_retention``). The job drops the expired hour partitions from the catalog,
so that no table shows them, and writes the list of expired objects. It deletes no file: the
owner of the buckets removes the listed objects, for example with the store's batch
operations. Running it again with the same parameters gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.lake import TABLE_ROOTS, plan_retention, retention_selects
from logtide.plans.families import LakeRoots
from logtide.plans.tables import PARTITIONED_TABLES, drop_partitions, switch_hours

_HOUR_DIR = r"/hour=([0-9]{2})/"


def expire_retention(spark: SparkSession, listing: DataFrame, as_of: dt.datetime, expired_path: str, days: int = 90,
                     mode: str = "exact_day", roots: LakeRoots | None = None, database: str | None = None) -> DataFrame:
    """Take what retention selects out of the tables, list it, and return the remaining listing.

    The expired objects (``bucket``, ``object_key``) are written to ``expired_path``, a new folder.
    Give ``roots`` if the lake's search tables are in use, so that their readers pass over the expired hours.
    """
    plan = plan_retention(listing, as_of, days, mode)
    plan.select("bucket", "object_key").write.parquet(expired_path)
    parts = (plan.select("root", "year", "month", "day", F.regexp_extract("object_key", _HOUR_DIR, 1).alias("hour"))
             .where(F.col("hour") != "").distinct().collect())
    by_root: dict[str, list] = {}
    for r in parts:
        by_root.setdefault(r["root"], []).append((r["year"], r["month"], r["day"], r["hour"]))
    for root, hours in by_root.items():
        if roots and TABLE_ROOTS[root] in PARTITIONED_TABLES:
            switch_hours(spark, f"{roots.optimized}/{root}", None, (), hours)
        if database:
            drop_partitions(spark, f"{database}.{TABLE_ROOTS[root]}", hours)
    return listing.where(~retention_selects(as_of, days, mode))
