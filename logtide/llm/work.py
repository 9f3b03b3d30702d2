"""Work tables: intermediate results written to the folder all executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import new_work_folder

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders of the work tables that the current step has made.
_made: ContextVar[tuple[str, ...]] = ContextVar("made", default=())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing), fixes generated row numbers, and lets later joins see real
    table sizes. The shuffle files of the write go as soon as it is done.
    """
    spark = df.sparkSession
    path, before = new_work_folder(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    _made.set((*_made.get(), path))
    return spark.read.schema(df.schema).parquet(path)


def finish(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``step`` returns and remove the work tables that it made on the way; nothing else may read those."""
    outer = _made.get()
    _made.set(())
    try:
        stored = materialize(step(), purpose)
        *used, kept = _made.get()
    except BaseException:
        _made.set(outer + _made.get())
        raise
    _made.set((*outer, kept))
    jvm, conf = stored.sparkSession.sparkContext._jvm, stored.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for folder in used:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
    return stored


def small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has no more than ``rows``; else joined by shuffling."""
    return F.broadcast(table) if table.count() <= rows else table


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Bound the texts that one Arrow batch hands to a Python worker at a time."""
    spark.conf.set(ARROW_ROWS, str(rows))
