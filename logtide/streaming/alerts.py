"""Continuous alerts: CDN server-error bursts per host, and API call bursts per identity."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.audit import event_time as audit_event_time
from logtide.operators.cdn import event_time as cdn_event_time
from logtide.schemas import AUDIT_FILES_SCHEMA, LOG_LINES_SCHEMA
from logtide.sources.audit import audit_events
from logtide.sources.cdn import parse_cdn_lines
from logtide.sources.files import parquet_stream
from logtide.streaming.windows import run_window_stream, window_partials, window_totals

CDN_WINDOW_MINUTES = 5
AUDIT_WINDOW_MINUTES = 10


def _lines_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    return parquet_stream(spark, path, schema, files_per_batch)


def _stored(spark: SparkSession, alerts: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    alerts.write.parquet(path)
    return spark.read.parquet(path)


def cdn_error_partials(lines: DataFrame) -> DataFrame:
    """Requests and server errors per host and five-minute window of the requests' own time."""
    rows = parse_cdn_lines(lines).select("host", cdn_event_time().alias("ts"), "status")
    return window_partials(rows, "host", "ts", CDN_WINDOW_MINUTES, {
        "requests": F.lit(1),
        "errors": F.when(F.col("status").between(500, 599), 1).otherwise(0),
    })


def cdn_error_alerts(totals: DataFrame, min_requests: int = 20, min_error_rate: float = 0.1) -> DataFrame:
    """Windows with at least ``min_requests`` requests and an error share of at least ``min_error_rate``."""
    rate = F.col("errors") / F.col("requests")
    return totals.where((F.col("requests") >= min_requests) & (rate >= min_error_rate)).select(
        "host", "window_start", "window_end", "requests", "errors", rate.alias("error_rate"))


def run_cdn_error_alerts(spark: SparkSession, lines_path: str, state_path: str, checkpoint: str,
                         alerts_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Process newly arrived CDN lines, then write the alerts from complete window counts to a new folder in ``alerts_path``."""
    stream = _lines_stream(spark, lines_path, LOG_LINES_SCHEMA, files_per_batch)
    run_window_stream(stream, cdn_error_partials, state_path, checkpoint).awaitTermination()
    alerts = cdn_error_alerts(window_totals(spark, state_path, "host", ["requests", "errors"]))
    return _stored(spark, alerts, alerts_path)


def audit_burst_partials(files: DataFrame) -> DataFrame:
    """API calls and failures per identity and ten-minute window of the events' own time."""
    rows = audit_events(files).select(F.col("useridentity.arn").alias("principal"),
                                      audit_event_time().alias("ts"), "errorcode")
    return window_partials(rows, "principal", "ts", AUDIT_WINDOW_MINUTES, {
        "calls": F.lit(1),
        "failures": F.when(F.col("errorcode").isNotNull(), 1).otherwise(0),
    })


def audit_bursts(totals: DataFrame, min_calls: int = 50) -> DataFrame:
    return totals.where(F.col("calls") >= min_calls).select(
        "principal", "window_start", "window_end", "calls", "failures")


def run_audit_bursts(spark: SparkSession, files_path: str, state_path: str, checkpoint: str,
                     alerts_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Process newly arrived audit files, then write the bursts from complete window counts to a new folder in ``alerts_path``."""
    stream = _lines_stream(spark, files_path, AUDIT_FILES_SCHEMA, files_per_batch)
    run_window_stream(stream, audit_burst_partials, state_path, checkpoint).awaitTermination()
    bursts = audit_bursts(window_totals(spark, state_path, "principal", ["calls", "failures"]))
    return _stored(spark, bursts, alerts_path)
