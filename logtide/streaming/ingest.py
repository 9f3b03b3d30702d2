"""Incremental routing of landed objects with Structured Streaming.

Notifications arrive as files of messages. Routing keeps no state between
records, so the stream is a plain projection written with the Parquet file
sink: its checkpoint and sink log make every record appear exactly once in
the move plan table, across any number of stops and restarts, and late
messages are routed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators.landing import move_plan
from logtide.schemas import MOVE_PLAN_SCHEMA, NOTIFICATIONS_SCHEMA
from logtide.sources.files import FileSystem, parquet_stream


def notification_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Messages read incrementally from Parquet files under ``path``."""
    return parquet_stream(spark, path, NOTIFICATIONS_SCHEMA, files_per_batch)


def ingest_stream(spark: SparkSession, notifications: str, plan_table: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Start routing notifications into the move plan table at ``plan_table``.

    With ``available_now`` the query processes what has arrived and stops
    (the scheduled mode); otherwise it keeps running. Returns the query.
    """
    plan = move_plan(notification_stream(spark, notifications, files_per_batch))
    writer = (plan.writeStream.format("parquet").option("path", plan_table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest(spark: SparkSession, notifications: str, plan_table: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Route everything that has arrived, then return the move plan table."""
    ingest_stream(spark, notifications, plan_table, checkpoint, files_per_batch).awaitTermination()
    if not FileSystem(spark).exists(plan_table):
        return spark.createDataFrame([], MOVE_PLAN_SCHEMA)
    return spark.read.schema(MOVE_PLAN_SCHEMA).parquet(plan_table)
