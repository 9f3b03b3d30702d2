"""Copying and storing files of the lake from Spark tasks.

Object operations run on executors, spread over many tasks, never in a
driver loop: each task opens the file system of the bucket root with
``pyarrow.fs`` (local paths, HDFS, S3, GCS, ...) and handles its share of
the keys. Because Spark may retry tasks and lazily re-evaluate plans, every
step is safe to repeat, and each job runs exactly once by writing its
status table and returning what it reads back.

Nothing here deletes a file. Relocation copies a landed object unchanged to its target key;
the status table tells which sources are no longer needed, and the owner of the landing
bucket removes them. The copy gets its final name when it is complete, so a retry never
meets half a file. A target that holds anything else is left alone.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.stored import DAMAGED, object_store, read_bytes

UNREADABLE = "unreadable"


def _size(filesystem, path: str):
    from pyarrow import fs as pafs
    info = filesystem.get_file_info(path)
    return None if info.type == pafs.FileType.NotFound else info.size


def _same_content(filesystem, one: str, other: str, chunk: int = 1 << 22) -> bool:
    if _size(filesystem, one) != _size(filesystem, other):
        return False
    with filesystem.open_input_stream(one) as a, filesystem.open_input_stream(other) as b:
        while block := a.read(chunk):
            if block != b.read(chunk):
                return False
    return True


def _copy(filesystem, src: str, dst: str) -> tuple[str, str | None]:
    source, target = _size(filesystem, src), _size(filesystem, dst)
    if source is None:
        return ("already_copied", None) if target is not None else ("missing", "source object not found")
    if target is not None:
        return ("already_copied", None) if _same_content(filesystem, src, dst) else ("collision", "the target holds another object")
    filesystem.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    copy = f"{dst}.{uuid.uuid4().hex}.copying"
    filesystem.copy_file(src, copy)
    filesystem.move(copy, dst)
    return "copied", None


def _relocate_batches(source_root: str, target_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = object_store(source_root)
        for batch in batches:
            statuses, errors = [], []
            for key, target, collides in zip(batch["key"], batch["target_key"], batch["collides"]):
                if collides:
                    statuses.append("collision")
                    errors.append("another object maps to the same target")
                    continue
                try:
                    status, error = _copy(src_fs, f"{src_base}/{key}", f"{_target_base(target_root)}/{target}")
                except Exception as exc:  # reported per object, the job goes on
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                statuses.append(status)
                errors.append(error)
            yield batch.assign(status=statuses, error=errors)
    return run


def _target_base(target_root: str) -> str:
    return object_store(target_root)[1]


def relocate_objects(spark: SparkSession, plan: DataFrame, source_root: str, target_root: str,
                     status_path: str, tasks: int | None = None) -> DataFrame:
    """Copy each planned object to its target key and record a status: sources ``copied`` or ``already_copied`` can go.

    ``plan`` holds ``key`` and ``target_key`` (and any other columns, kept).
    Repeated records of one object give one status, for the earliest notice
    (``received_at``, if the plan has it); different keys sharing a target are all
    flagged ``collision``. Both roots must be on the same file
    system. The status table is written to ``status_path``, a new folder, and returned.
    """
    order = F.struct(*[c for c in ("received_at", "target_key") if c in plan.columns])
    objects = [c for c in ("bucket", "key") if c in plan.columns]
    per_key = plan.groupBy(*[F.col(c).alias(f"__{c}") for c in objects]).agg(
        F.min_by(F.struct("*"), order).alias("notice")).select("notice.*")
    # A target collides when more than one distinct key maps to it (min and max differ).
    targets = per_key.groupBy("target_key").agg((F.min("key") != F.max("key")).alias("collides"))
    flagged = per_key.join(targets, "target_key")
    n = tasks or spark.sparkContext.defaultParallelism
    copied = flagged.repartition(n, "key").mapInPandas(_relocate_batches(source_root, target_root),
                                                       _ddl(flagged, ["status string", "error string"]))
    copied.write.parquet(status_path)
    return spark.read.parquet(status_path)


def _readable(key: str, content: bytes) -> bool:
    """Whether a file's data can be read to its end; only gzip files can be damaged."""
    try:
        for _ in read_bytes(key, io.BytesIO(content)):
            pass
    except DAMAGED:
        return False
    return True


def _store_batches(target_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = object_store(target_root)
        for batch in batches:
            statuses = []
            for key, target, content in zip(batch["key"], batch["target_key"], batch["content"]):
                content = content or b""
                readable = _readable(key, content)
                path = f"{base}/{target}" if readable else f"{base}/{UNREADABLE}/{target}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                copy = f"{path}.{uuid.uuid4().hex}.copying"
                with filesystem.open_output_stream(copy, compression=None) as out:
                    out.write(content)
                filesystem.move(copy, path)
                statuses.append("stored" if readable else "unreadable")
            yield batch.drop(columns="content").assign(status=statuses)
    return run


def store_objects(spark: SparkSession, objects: DataFrame, target_root: str, status_path: str) -> DataFrame:
    """Store delivered files (``key``, ``target_key``, ``content``, any text columns) unchanged under their target keys.

    Gzip files that are damaged or cut short are set aside under ``unreadable/``, so that
    no reader of the tier meets them. A retried task writes the same files again.
    The status table is written to ``status_path``, a new folder, and returned.
    """
    stored = objects.mapInPandas(_store_batches(target_root), _ddl(objects.drop("content"), ["status string"]))
    stored.write.parquet(status_path)
    return spark.read.parquet(status_path)


def _ddl(df: DataFrame, extra: list[str]) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join(cols + extra)
