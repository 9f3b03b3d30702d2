"""CDN access logs: tab-separated lines with two ``#`` header lines per file.

Parsing is one projection over the lines, so it runs inside whole-stage
codegen: split on tab, take fields by position (missing ones are NULL,
extra ones ignored), and type six columns with NULL for anything that is
not a value. ``\\N`` is NULL; every other text, ``-`` included, is kept as
logged. The hour comes from the file's key, never from the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import parsing
from logtide.functions.keys import with_key_hour
from logtide.sources.files import read_raw_text
from logtide.schemas import CDN_COLUMNS, HOUR_COLUMNS

_TYPED = {
    "date": parsing.iso_date,
    "bytes": lambda c: parsing.integral(c, "bigint"),
    "status": lambda c: parsing.integral(c, "int"),
    "requestbytes": lambda c: parsing.integral(c, "bigint"),
    "timetaken": parsing.decimal_float,
    "encryptedfields": lambda c: parsing.integral(c, "int"),
}


def fields_from_split(fields: Column) -> list[Column]:
    """The 26 typed columns from the line split on tabs."""
    out = []
    for i, (name, _) in enumerate(CDN_COLUMNS):
        raw = F.get(fields, i)
        text = F.when(raw != F.lit("\\N"), raw)
        out.append(_TYPED.get(name, lambda c: c)(text).alias(name))
    return out


def parse_cdn_lines(lines: DataFrame) -> DataFrame:
    """Typed CDN rows with hour partition columns from ``(file_key, line)`` rows.

    One row per line not starting with ``#``; lines of files whose key names
    no hour are skipped. Nothing is cleaned or de-duplicated. Rows that
    already carry ``year``, ``month``, ``day``, ``hour`` (read from the raw
    tier's directories) keep that hour.
    """
    records = lines.where(~F.col("line").startswith("#"))
    if "hour" in lines.columns:
        rows = records.select("line", *HOUR_COLUMNS).where(F.col("hour").isNotNull())
    else:
        rows = with_key_hour(records.select("file_key", "line"), "file_key", ("cloudfront",),
                             keep_unrecognized=False)
    # The split is its own column so each line is split once, not once per field.
    staged = rows.select(F.split(F.col("line"), "\t", -1).alias("__f"), *HOUR_COLUMNS)
    return staged.select(*fields_from_split(F.col("__f")), *HOUR_COLUMNS)


def read_cdn_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered CDN log lines table (``file_key``, ``line_no``, ``line``)."""
    return spark.read.parquet(f"{source_dir}/cdn_log_lines.parquet")


def read_cdn_raw(spark: SparkSession, raw_root: str, hours=None) -> DataFrame:
    """Parse the raw tier: gzipped log files under ``<raw_root>/year=/month=/day=/hour=/``.

    Only the requested hours' directories are listed and read; a file's hour
    is its directory's, which routing took from its name.
    """
    return parse_cdn_lines(read_raw_text(spark, raw_root, hours).where(F.col("hour").isNotNull()))
