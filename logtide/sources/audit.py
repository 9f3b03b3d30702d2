"""Audit logs: one JSON document ``{"Records": [...]}`` per delivered file.

Each record is one API call. Documents are parsed with a declared schema
using the wire (camelCase) key names, since JSON keys are case-sensitive,
then the struct is cast to the lake's lower-case schema, which renames
fields by position. Free-form payloads (request parameters, response
elements, ...) stay JSON text. Absent keys are NULL and unknown keys are
ignored. Documents that are not a JSON object, or have no ``Records`` array,
yield no events; ``corrupt_audit_files`` reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.keys import with_key_hour
from logtide.schemas import AUDIT_SCHEMA, HOUR_COLUMNS, WIRE_AUDIT_EVENT
from logtide.sources.files import read_raw_text

# Spark's JSON reader also takes single quotes, and stops at the end of the first value whatever follows.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole(body: Column, schema: T.DataType | str) -> Column:
    """The document read as ``schema``, NULL unless it is one JSON object and nothing else."""
    # Inside brackets, text after the object is an error.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), schema, _STRICT)
    return F.when(body.rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(listed) == 1), listed[0])


def audit_records(body: Column, event: T.StructType = WIRE_AUDIT_EVENT) -> Column:
    """The events of a document, NULL if it is no JSON object with a ``Records`` array.

    What is not an object in that array is left out. ``event`` says which fields to read.
    """
    document = T.StructType([T.StructField("Records", T.ArrayType(event))])
    records = _whole(body, T.ArrayType(document))["Records"]
    # One element that is no object spoils the typed array; then each element is read on its own.
    texts = F.filter(_whole(body, "array<struct<Records: array<string>>>")["Records"], lambda r: r.startswith("{"))
    return F.coalesce(F.filter(records, lambda r: r.isNotNull()),
                      F.transform(texts, lambda r: F.from_json(r, event, _STRICT)))


def audit_events(files: DataFrame, with_hour: bool = True) -> DataFrame:
    """One row per audit event of ``(file_key, body)`` rows, lake schema plus hour columns.

    The hour comes from the file key: date from its directories, hour from
    the last ``yyyyMMddTHH`` stamp of its name. Files whose key names no
    hour are skipped.
    """
    if with_hour and "hour" not in files.columns:
        files = with_key_hour(files.select("file_key", "body"), "file_key", ("cloudtrail",),
                              keep_unrecognized=False)
    elif with_hour:
        files = files.where(F.col("hour").isNotNull())
    extra = [F.col(c) for c in HOUR_COLUMNS] if with_hour else []
    events = files.select(F.explode(audit_records(F.col("body"))).alias("__e"), *extra)
    lake = F.col("__e").cast(AUDIT_SCHEMA)
    return events.select(*[lake[f.name].alias(f.name) for f in AUDIT_SCHEMA.fields], *extra)


def corrupt_audit_files(files: DataFrame) -> DataFrame:
    """Files whose body cannot yield events: ``invalid_json`` or ``no_records``.

    Returns their rows with ``reason`` and ``body_chars``. A valid document with an empty
    ``Records`` array is fine and not reported.
    """
    reason = (F.when(_whole(F.col("body"), "array<string>").isNull(), "invalid_json")
              .when(_whole(F.col("body"), "array<struct<Records: array<string>>>")["Records"].isNull(), "no_records"))
    # Exploding one element keeps the reason from being evaluated again by the filter.
    checked = files.select("*", F.explode(F.array(reason)).alias("reason"), F.length("body").alias("body_chars"))
    return checked.where(F.col("reason").isNotNull())


def read_audit_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/audit_log_files.parquet")


def read_audit_raw(spark: SparkSession, raw_root: str, hours=None) -> DataFrame:
    """Parse the raw tier of audit files: each file is one (possibly pretty-printed) document."""
    files = read_raw_text(spark, raw_root, hours, whole_file=True).where(F.col("hour").isNotNull())
    return audit_events(files.withColumnRenamed("line", "body"))
