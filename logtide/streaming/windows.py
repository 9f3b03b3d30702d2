"""Windowed counts over a stream that never drop late rows.

Structured Streaming's own window state either drops rows behind the
watermark or, without a watermark, keeps every window in executor memory
forever. Here each micro-batch instead aggregates its rows per key and
window and writes that partial result to a table partition named after
the batch and the time of writing. A batch that is repeated after a restart is
written again, and only its latest partition counts. The complete count of a window is
the sum of its partials, whatever the order in which rows arrived; alerts
are read from those sums.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def window_partials(rows: DataFrame, key: str, ts: str, minutes: int, measures: dict[str, Column]) -> DataFrame:
    """Per key and tumbling window of ``minutes``: the sums of the measure columns."""
    w = F.window(ts, f"{minutes} minutes")
    return rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(
        F.col(key), w.start.alias("window_start"), w.end.alias("window_end")).agg(
        *[F.sum(expr).cast("bigint").alias(name) for name, expr in measures.items()])


def write_partials(batch: DataFrame, batch_id: int, partials_path: str) -> None:
    """Add the partials of this batch; they stand in for those of an earlier try."""
    (batch.withColumns({"batch_id": F.lit(batch_id), "written_at": F.lit(time.time_ns())})
     .write.mode("append").partitionBy("batch_id", "written_at").parquet(partials_path))


def window_totals(spark: SparkSession, partials_path: str, key: str, measures: Sequence[str]) -> DataFrame:
    """Complete counts per key and window: the sum of every batch's partial."""
    from logtide.sources.files import FileSystem
    if not FileSystem(spark).exists(partials_path):
        cols = ", ".join([f"{key} string", "window_start timestamp", "window_end timestamp"]
                         + [f"{m} bigint" for m in measures])
        return spark.createDataFrame([], cols)
    partials = spark.read.parquet(partials_path)
    latest = partials.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return partials.join(latest, ["batch_id", "written_at"]).groupBy(key, "window_start", "window_end").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures])


def run_window_stream(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], partials_path: str,
                      checkpoint: str, available_now: bool = True):
    """Start a query that writes per-batch window partials; returns the query."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_partials(prepare(batch), batch_id, partials_path)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
