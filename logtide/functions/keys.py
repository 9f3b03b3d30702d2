"""Object keys of delivered log files: which family a key belongs to and its hour.

A file's hour comes from its name, never from the rows inside it. These
patterns are the single definition of that rule; routing, conversion and
the lake listing reports all use them.

Key shapes (Y, M, D, h are 4, 2, 2, 2 digits that must form a real date and hour):

- CDN access logs: ``cloudfronts/<dist>.Y-M-D-h.<rest>``, dist without ``.``
- object-storage access logs: ``s3buckets/Y-M-D-h-<rest>``
- audit logs: ``cloudtrail/AWSLogs/<account>/CloudTrail/<region>/Y/M/D/<name>``,
  the hour taken from the last ``yyyyMMddTHH`` stamp in the name
- audit digests: the same with ``CloudTrail-Digest`` in place of ``CloudTrail``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.parsing import base_name
from logtide.functions.partitions import hour_start_col

# One pattern per family. Each captures a literal marker naming the family,
# then year, month, day and hour. The families' literal prefixes exclude one
# another, so at most one pattern matches a key. (?s) lets free text span
# any character.
_FAMILY_PATTERNS = {
    "cloudfront": r"(cloudfronts/)[^.]*\.([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})\..*",
    "s3access": r"(s3buckets/)([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})-.*",
    "cloudtrail": r"cloudtrail/AWSLogs/[^/]*/(CloudTrail/)[^/]*/([0-9]{4})/([0-9]{2})/([0-9]{2})/.*[0-9]{8}T([0-9]{2}).*",
    "digest": (r"cloudtrail/AWSLogs/[^/]*/(CloudTrail-Digest/)[^/]*/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
               r".*[0-9]{8}T([0-9]{2}).*"),
}
_MARKERS = {"cloudfronts/": "cloudfront", "s3buckets/": "s3access", "CloudTrail/": "cloudtrail",
            "CloudTrail-Digest/": "digest"}

FAMILIES = ("cloudfront", "s3access", "cloudtrail", "digest")
UNRECOGNIZED = "unrecognized"

# Where each family's raw files go, relative to the partitioned bucket.
RAW_PREFIX = {
    "cloudfront": "cloudfronts/raw",
    "s3access": "s3buckets/raw",
    "cloudtrail": "cloudtrail/raw",
    "digest": "cloudtrail/digest",
}

_SEP = "\u0000"


def _escape(key: Column) -> Column:
    # NUL and U+0001 become two-character sequences the patterns treat like
    # any other non-digit, non-separator character, so matching is unchanged.
    special = F.coalesce((F.instr(key, _SEP) > 0) | (F.instr(key, "\u0001") > 0), F.lit(False))
    escaped = F.replace(F.replace(key, F.lit("\u0001"), F.lit("\u0001\u0003")), F.lit(_SEP),
                        F.lit("\u0001\u0002"))
    return F.when(special, escaped).otherwise(key)


def _packed_parts(key: Column, families: tuple[str, ...]) -> Column:
    """Array [marker, year, month, day, hour] of the matching family, or NULL.

    One regex evaluation per key: the alternation of the families' patterns
    is rewritten into a NUL-separated record and split.
    """
    branches = [_FAMILY_PATTERNS[f] for f in families]
    pattern = "(?s)^(?:" + "|".join(branches) + r")\z"
    groups = [[1 + 5 * i + j for i in range(len(families))] for j in range(5)]
    replacement = _SEP.join("".join(f"${g}" for g in part) for part in groups)
    packed = F.regexp_replace(_escape(key), pattern, replacement)
    return F.when(F.coalesce(packed.contains(_SEP), F.lit(False)), F.split(packed, _SEP, -1))


def key_parts(key: Column, families: tuple[str, ...] = FAMILIES) -> Column:
    """Array [marker, year, month, day, hour] when the key has one of the families' shapes, else NULL.

    Store it as a column and derive the family and hour from that column
    (``with_key_hour``), so the regex runs once per key.
    """
    return _packed_parts(key, families)


def with_key_hour(df: DataFrame, key: str | Column, families: tuple[str, ...] = FAMILIES,
                  keep_unrecognized: bool = True) -> DataFrame:
    """Add ``family``, ``year``, ``month``, ``day``, ``hour`` classified from a key column.

    With ``keep_unrecognized`` False, rows whose key matches none of the
    families (or names no real hour) are dropped.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    # Each step is its own projection referencing the previous step's columns
    # several times, so the optimizer keeps the regex and the date check
    # evaluated once per row instead of inlining them into every field.
    marker_map = F.create_map(*[x for k, v in _MARKERS.items() for x in (F.lit(k), F.lit(v))])
    parts = F.col("__kp")
    staged = df.select("*", key_parts(key_col, families).alias("__kp"))
    y, m, d, h = (F.get(parts, i) for i in (1, 2, 3, 4))
    staged = staged.select("*", (parts.isNotNull() & hour_start_col(y, m, d, h).isNotNull()).alias("__ok"))
    ok = F.col("__ok")
    null = F.lit(None).cast("string")
    fields = [F.when(ok, F.element_at(marker_map, F.get(parts, 0))).otherwise(F.lit(UNRECOGNIZED)).alias("family"),
              *[F.when(ok, F.get(parts, i)).otherwise(null).alias(c)
                for i, c in zip((1, 2, 3, 4), ("year", "month", "day", "hour"))]]
    if keep_unrecognized:
        return staged.select(*df.columns, *fields)
    # Dropping unrecognized keys through an explode of a zero-or-one element
    # array keeps the classification in one place: a row filter here would be
    # pushed below the projections and evaluate the regex once per reference.
    kept = staged.select(*df.columns, F.explode(F.when(ok, F.array(F.struct(*fields)))).alias("__kh"))
    return kept.select(*df.columns, *[F.col(f"__kh.{c}").alias(c) for c in ("family", "year", "month", "day",
                                                                             "hour")])


def target_key(family: Column, key: Column, year: Column, month: Column, day: Column, hour: Column,
               received_hour: Column) -> Column:
    """Key a landed object moves to.

    CDN and storage files keep their names under the family's raw hour
    directory; audit files and digests keep only their base name. Anything
    else goes to ``unrecognized/<YYYY-MM-DD-HH>_<base name>``, stamped with
    the hour it was received (``received_hour`` is that stamp, or NULL for
    the bare base name).
    """
    part = F.format_string("year=%s/month=%s/day=%s/hour=%s/", year, month, day, hour)
    name = base_name(key)
    cdn_name = F.substring(key, len("cloudfronts/") + 1, 1 << 30)
    access_name = F.substring(key, len("s3buckets/") + 1, 1 << 30)
    quarantined = F.when(received_hour.isNull(), F.concat(F.lit("unrecognized/"), name)).otherwise(
        F.concat(F.lit("unrecognized/"), received_hour, F.lit("_"), name))
    return (
        F.when(family == "cloudfront", F.concat(F.lit("cloudfronts/raw/"), part, cdn_name))
        .when(family == "s3access", F.concat(F.lit("s3buckets/raw/"), part, access_name))
        .when(family == "cloudtrail", F.concat(F.lit("cloudtrail/raw/"), part, name))
        .when(family == "digest", F.concat(F.lit("cloudtrail/digest/"), part, name))
        .otherwise(quarantined)
    )
