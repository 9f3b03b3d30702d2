"""Hour partitions: zero-padded UTC strings ``year/month/day/hour``.

An hour is the unit of work and of replacement in the lake. These helpers
build the four strings from instants, turn them back into instants, and
select hours with predicates on the partition columns only, so Spark prunes
partitions instead of reading them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.schemas import HOUR_COLUMNS

Hour = tuple[str, str, str, str]


def hour_of(instant: dt.datetime) -> Hour:
    """The UTC hour of an instant as four padded strings; naive instants are UTC."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc)
    return (f"{instant.year:04d}", f"{instant.month:02d}", f"{instant.day:02d}", f"{instant.hour:02d}")


def hour_start(hour: Hour) -> dt.datetime:
    """The first instant (UTC) of an hour."""
    y, m, d, h = (int(x) for x in hour)
    return dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc)


def shift_hour(hour: Hour, hours: int) -> Hour:
    return hour_of(hour_start(hour) + dt.timedelta(hours=hours))


def hours_between(first: Hour, last: Hour) -> list[Hour]:
    """Every hour from ``first`` to ``last``, both included."""
    start, end = hour_start(first), hour_start(last)
    out = []
    while start <= end:
        out.append(hour_of(start))
        start += dt.timedelta(hours=1)
    return out


def partition_path(hour: Hour) -> str:
    y, m, d, h = hour
    return f"year={y}/month={m}/day={d}/hour={h}"


def with_hour_partition(df: DataFrame, ts: str | Column, offset_hours: int = 0) -> DataFrame:
    """Add the UTC hour of ``ts`` (shifted by ``offset_hours``) as partition columns and path.

    An offset of -1 gives the hour a scheduled job processes, +1 the hour it
    registers ahead of arrival.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.timestamp_add("HOUR", F.lit(offset_hours), col) if offset_hours else col
    df = df.withColumn("__ts", shifted)
    df = df.select(
        "*",
        F.date_format("__ts", "yyyy").alias("year"),
        F.date_format("__ts", "MM").alias("month"),
        F.date_format("__ts", "dd").alias("day"),
        F.date_format("__ts", "HH").alias("hour"),
    ).drop("__ts")
    return df.withColumn("partition_path", partition_path_col())


def partition_path_col(prefix: str = "") -> Column:
    return F.format_string(prefix + "year=%s/month=%s/day=%s/hour=%s", *[F.col(c) for c in HOUR_COLUMNS])


def hour_start_col(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Start of an hour given as digit strings, NULL unless they form a real UTC date and hour.

    Built from integer parts rather than by parsing text, which is several
    times cheaper per row.
    """
    parts = [c.try_cast("int") for c in (year, month, day, hour)]
    return F.try_make_timestamp(*parts, F.lit(0), F.lit(0), F.lit("UTC"))


def partition_hour_start() -> Column:
    """Start instant of the row's partition hour."""
    return hour_start_col(*[F.col(c) for c in HOUR_COLUMNS])


def hours_predicate(hours: Iterable[Hour]) -> Column | None:
    """Predicate selecting the given hours; ``None`` for an empty set.

    It references each partition column once (a set lookup on the joined
    hour text), so it stays small for long ranges. Spark evaluates such a
    predicate on partition values alone, so directories are still pruned.
    """
    keys = sorted({"-".join(h) for h in hours})
    if not keys:
        return None
    return F.concat_ws("-", *[F.col(c) for c in HOUR_COLUMNS]).isin(keys)


def filter_hours(df: DataFrame, hours: Iterable[Hour] | None) -> DataFrame:
    """Keep the rows of the given hours; ``None`` keeps all, an empty set none."""
    if hours is None:
        return df
    pred = hours_predicate(hours)
    return df.where(F.lit(False)) if pred is None else df.where(pred)


def utc_range(df: DataFrame, instant: Column) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest value of a timestamp column as UTC datetimes, None without any.

    They are fetched as numbers: Python would read timestamps in the local time zone.
    """
    low, high = df.agg(F.unix_micros(F.min(instant)), F.unix_micros(F.max(instant))).first()
    if low is None:
        return None
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + dt.timedelta(microseconds=low), epoch + dt.timedelta(microseconds=high)
