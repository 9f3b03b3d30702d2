"""One de-duplicated table of audit events, kept current as files arrive.

Events are spread over buckets by their id. A batch is first reduced to one row per event, then
merged with the stored rows of the buckets it touches, and only these buckets are written
anew, into a new folder. A small table per batch names the folder of every bucket, so
readers see a whole version, and a batch that is repeated after a stop starts from
the version before it: nothing is counted twice. Folders of older versions are left to clean-up.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.parsing import iso_instant
from logtide.schemas import AUDIT_FILES_SCHEMA
from logtide.sources.audit import audit_records
from logtide.sources.files import FileSystem, parquet_stream

BUCKETS = 64
# Key in the record, column in the table.
_FIELDS = {"eventSource": "eventsource", "eventName": "eventname", "awsRegion": "awsregion",
           "recipientAccountId": "recipientaccountid", "errorCode": "errorcode"}
# The id as a variant, since only its type tells 5 from "5".
_EVENT = T.StructType([T.StructField("eventID", T.VariantType()), T.StructField("eventTime", T.StringType()),
                       T.StructField("userIdentity", T.StructType([T.StructField("arn", T.StringType())])),
                       *[T.StructField(f, T.StringType()) for f in _FIELDS]])
_COLUMNS = ("eventtime", "eventsource", "eventname", "awsregion", "recipientaccountid", "principal", "errorcode")
EVENTS_SCHEMA = ("eventid string, eventtime timestamp, " + ", ".join(f"{c} string" for c in _COLUMNS[1:])
                 + ", deliveries bigint, files bigint")
# file_key and place say where the columns come from.
_STORED = f"{EVENTS_SCHEMA}, file_key string, place int"


def _merged(rows: DataFrame) -> DataFrame:
    """One row per event; its columns come from the first record of the smallest file key."""
    first = F.min_by(F.struct(*_COLUMNS, "file_key", "place"), F.struct("file_key", "place"))
    return rows.groupBy("eventid").agg(first.alias("first"), F.sum("deliveries").alias("deliveries"), F.sum("files").alias("files")).select(
        "eventid", *[f"first.{c}" for c in _COLUMNS], "deliveries", "files", "first.file_key", "first.place")


def file_events(files: DataFrame) -> DataFrame:
    """The events of ``file_key, body`` rows, one row per event; every file is given once."""
    records = files.select("file_key", F.posexplode(audit_records(F.col("body"), _EVENT)).alias("place", "r"))
    named = records.where("schema_of_variant(r.eventID) = 'STRING'").select(
        F.expr("variant_get(r.eventID, '$', 'string')").alias("eventid"), iso_instant(F.col("r.eventTime")).alias("eventtime"),
        *[F.col(f"r.{f}").alias(c) for f, c in _FIELDS.items()], F.col("r.userIdentity.arn").alias("principal"), "file_key", "place")
    # A file may repeat an event: it counts as one file.
    first = F.min_by(F.struct(*_COLUMNS, "place"), "place")
    per_file = named.where("eventid != ''").groupBy("eventid", "file_key").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    return _merged(per_file.select("eventid", "first.*", "file_key", "deliveries", F.lit(1).cast("bigint").alias("files")))


def _version(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The folder of every bucket in the newest version, or the newest before a batch."""
    if not FileSystem(spark).exists(f"{path}/versions"):
        return {}
    versions = spark.read.schema("bucket int, folder string, batch bigint, written_at bigint").parquet(f"{path}/versions")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.agg(F.max(F.struct("batch", "written_at"))).first()[0]
    return {} if newest is None else {r["bucket"]: r["folder"] for r in versions.where(
        (F.col("batch") == newest["batch"]) & (F.col("written_at") == newest["written_at"])).collect()}


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(*[f"{path}/{f}" for f in sorted(folders)])


def merge_batch(files: DataFrame, batch: int, path: str, buckets: int = BUCKETS) -> None:
    """Merge the events of a batch of audit files into the table at ``path``."""
    spark = files.sparkSession
    bucket = F.pmod(F.xxhash64("eventid"), F.lit(buckets)).cast("int")
    written_at = time.time_ns()
    new, data = [f"{part}/batch={batch}/written_at={written_at}" for part in ("new", "data")]
    file_events(files).withColumn("bucket", bucket).write.parquet(f"{path}/{new}")
    added = spark.read.parquet(f"{path}/{new}")
    touched = {r[0] for r in added.select("bucket").distinct().collect()}
    if not touched:
        return
    known = _version(spark, path, batch)
    stored = _read(spark, path, [f for b, f in known.items() if b in touched])
    merged = _merged(stored.unionByName(added.drop("bucket"))).withColumn("bucket", bucket)
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/{data}")
    version = known | {b: f"{data}/bucket={b}" for b in touched}
    spark.createDataFrame(sorted(version.items()), "bucket int, folder string").coalesce(1).write.parquet(
        f"{path}/versions/batch={batch}/written_at={written_at}")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the event table."""
    return _read(spark, path, list(_version(spark, path).values())).drop("file_key", "place")


def run_event_store(spark: SparkSession, files_path: str, path: str, checkpoint: str, files_per_batch: int | None = None,
                    buckets: int = BUCKETS) -> DataFrame:
    """Merge all audit files that have arrived, each row of which is one file, and return the event table."""
    stream = parquet_stream(spark, files_path, AUDIT_FILES_SCHEMA, files_per_batch)
    (stream.writeStream.foreachBatch(lambda files, batch: merge_batch(files, batch, path, buckets))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return read_events(spark, path)
