"""File-system access through Hadoop's FileSystem API, for any lake root URI.

Only metadata calls (exists, list, make folder) run on the driver; file
contents are read by Spark tasks. Nothing here deletes or moves files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.partitions import Hour, partition_path


class FileSystem:
    """Thin helper over ``org.apache.hadoop.fs.FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._path(path)
        fs = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def mkdirs(self, path: str) -> bool:
        return bool(self._fs(path).mkdirs(self._path(path)))

def existing_hour_dirs(spark: SparkSession, root: str, hours: Iterable[Hour]) -> list[str]:
    """The hour directories under ``root`` that exist, for the given hours."""
    fs = FileSystem(spark)
    out = []
    for h in hours:
        path = f"{root}/{partition_path(h)}"
        if fs.exists(path):
            out.append(path)
    return out


_HOUR_DIR = r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/[^/]*$"


def read_raw_text(spark: SparkSession, root: str, hours: Iterable[Hour] | None = None,
                  whole_file: bool = False) -> DataFrame:
    """Lines (or whole files) of the text files under a raw tier root.

    Columns: ``file_name``, the hour of the file's directory as ``year``,
    ``month``, ``day``, ``hour`` strings (directory discovery would turn them
    into integers), and ``line``. With ``hours`` only those hour directories
    are listed; otherwise the whole tree. Gzipped files are decompressed.
    """
    if hours is None:
        paths = [root] if FileSystem(spark).exists(root) else []
    else:
        paths = existing_hour_dirs(spark, root, hours)
    if not paths:
        return spark.createDataFrame(
            [], "file_name string, year string, month string, day string, hour string, line string")
    reader = (spark.read.format("text").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "[!_.]*").option("wholetext", str(whole_file).lower()))
    if not whole_file:
        reader = reader.option("lineSep", "\n")  # a carriage return is part of its line
    text = reader.load(paths)
    path = F.col("_metadata.file_path")
    return text.select(
        F.try_url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        *[F.when(F.regexp_extract(path, _HOUR_DIR, i + 1) != "", F.regexp_extract(path, _HOUR_DIR, i + 1)).alias(c)
          for i, c in enumerate(("year", "month", "day", "hour"))],
        F.col("value").alias("line"),
    )


def parquet_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over Parquet files: a folder of arriving files, or one file given by its path.

    A file stream watches a folder, so a single-file table is read through
    its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark).is_dir(path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
