"""Object-storage server access logs: space-separated lines with quoted parts.

A line is parsed by one full-line pattern with 26 groups; the last six
(the tail) are optional. A line that does not match in full becomes a row
of 26 NULLs, so counts still see it. ``bytessent`` and ``objectsize`` are
digits as bigint, everything else stays verbatim text: the user agent keeps
its quotes and ``-`` stays ``-``.

Instead of 26 separate regex extractions per line, the pattern is applied
once with ``regexp_replace`` into a NUL-separated record that is split
into fields. So that a line containing NUL itself still parses exactly,
NUL and U+0001 are first escaped to two-character sequences that the
grammar treats like any other non-space character, and the fields are
unescaped after the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import parsing
from logtide.functions.keys import with_key_hour
from logtide.schemas import ACCESS_COLUMNS, HOUR_COLUMNS
from logtide.sources.files import read_raw_text

# The access log line grammar, 26 groups, the last six optional.
ACCESS_LINE_PATTERN = (
    r'([^ ]*) ([^ ]*) \[(.*?)\] ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) "([^ ]*) ([^ ]*) (- |[^ ]*)" '
    r'(-|[0-9]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*") ([^ ]*)'
    r'(?: ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*))?.*'
)

# Full-line match; (?d) makes only \n a line terminator, so '.' spans \r.
_FULL = r"(?d)^(?:" + ACCESS_LINE_PATTERN + r")\z"

# The same grammar with the optional tail captured as a whole (group 21), so a
# present-but-empty tail field can be told apart from an absent tail.
_TAIL_AWARE = (
    r"(?d)^"
    r'([^ ]*) ([^ ]*) \[(.*?)\] ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) "([^ ]*) ([^ ]*) (- |[^ ]*)" '
    r'(-|[0-9]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*") ([^ ]*)'
    r"( ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*))?.*\z"
)
_SEP = "\u0000"
# Fields 1-20, the six tail fields (groups 22-27), then the whole tail as a presence flag.
_PACKED = _SEP.join([f"${i}" for i in range(1, 21)] + [f"${i}" for i in range(22, 28)] + ["$21"])

_NUMERIC = {"bytessent", "objectsize"}


def _escape(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("\u0001"), F.lit("\u0001\u0003")), F.lit(_SEP), F.lit("\u0001\u0002"))


def _unescape(field: Column) -> Column:
    return F.replace(F.replace(field, F.lit("\u0001\u0002"), F.lit(_SEP)), F.lit("\u0001\u0003"), F.lit("\u0001"))


def access_parts(line: Column) -> Column:
    """The line rewritten by the grammar and split: 26 fields plus the tail flag, or NULL if it does not match.

    Keep it as a column of its own (``with_access_fields``) so the regex runs
    once per line rather than once per field.
    """
    special = F.coalesce((F.instr(line, _SEP) > 0) | (F.instr(line, "\u0001") > 0), F.lit(False))
    escaped = F.when(special, _escape(line)).otherwise(line)
    packed = F.regexp_replace(escaped, _TAIL_AWARE, _PACKED)
    # A matched line becomes a record with separators; an unmatched one is returned unchanged.
    parts = F.split(packed, _SEP, -1)
    return F.when(F.coalesce(packed.contains(_SEP), F.lit(False)),
                  F.when(special, F.transform(parts, _unescape)).otherwise(parts))


def fields_from_parts(parts: Column) -> list[Column]:
    """The 26 typed columns from an ``access_parts`` column; all NULL when the line did not match."""
    tail_present = F.get(parts, 26) != F.lit("")
    out = []
    for i, (name, _) in enumerate(ACCESS_COLUMNS):
        value = F.get(parts, i)
        if i >= 20:
            value = F.when(tail_present, value)
        if name in _NUMERIC:
            value = parsing.digits(value, "bigint")
        out.append(value.alias(name))
    return out


def line_matches(line: Column) -> Column:
    """True when the whole line follows the access log grammar."""
    return F.coalesce(line.rlike(_FULL), F.lit(False))


def parse_access_lines(lines: DataFrame, with_hour: bool = True) -> DataFrame:
    """Typed access log rows from ``(file_key, line)`` rows, one row per line.

    With ``with_hour`` the hour partition columns come from keys of the form
    ``s3buckets/YYYY-MM-DD-HH-...`` and lines of other files are skipped.
    """
    if not with_hour:
        staged = lines.select(access_parts(F.col("line")).alias("__parts"))
        return staged.select(*fields_from_parts(F.col("__parts")))
    if "hour" in lines.columns:
        rows = lines.select("line", *HOUR_COLUMNS).where(F.col("hour").isNotNull())
    else:
        rows = with_key_hour(lines.select("file_key", "line"), "file_key", ("s3access",), keep_unrecognized=False)
    staged = rows.select(access_parts(F.col("line")).alias("__parts"), *HOUR_COLUMNS)
    return staged.select(*fields_from_parts(F.col("__parts")), *HOUR_COLUMNS)


def unparsed_access_lines(lines: DataFrame) -> DataFrame:
    """Input rows whose line does not follow the grammar, copied unchanged."""
    return lines.where(~line_matches(F.col("line")))


def read_access_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/storage_access_lines.parquet")


def read_lake_access_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/lake_access_lines.parquet")


def read_access_raw(spark: SparkSession, raw_root: str, hours=None) -> DataFrame:
    """Parse the raw tier of storage access logs under ``<raw_root>/year=/.../hour=/``."""
    return parse_access_lines(read_raw_text(spark, raw_root, hours).where(F.col("hour").isNotNull()))


def read_lake_access_raw(spark: SparkSession, root: str) -> DataFrame:
    """The lake's own bucket access logs: a flat, unpartitioned folder of log files."""
    return parse_access_lines(read_raw_text(spark, root), with_hour=False)
