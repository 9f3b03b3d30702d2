"""Read stored log files that a table names, from any object store, whatever the files are called.

Spark's own readers list folders, leave out names that begin with ``_`` or ``.``, and
choose how to decompress by endings such as ``.bz2``. Here a table of keys says what to read,
and the lake's rule holds: keys ending in ``.gz`` are gzip data, perhaps of several
members, and all others plain text. Files are read in pieces by the tasks.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

DAMAGED = (OSError, EOFError, zlib.error)
_CHUNK = 1 << 22


def object_store(root: str):
    """The file system of a root and the root's path in it."""
    from pyarrow import fs as pafs
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    if root.startswith("/"):
        return pafs.LocalFileSystem(), root
    filesystem, path = pafs.FileSystem.from_uri(root)
    return filesystem, path


def read_bytes(key: str, stream) -> Iterator[bytes]:
    """The decompressed content of a file in pieces; damaged gzip data raises one of ``DAMAGED``."""
    data = gzip.GzipFile(fileobj=stream) if key.endswith(".gz") else stream
    while piece := data.read(_CHUNK):
        yield piece


def _check(root: str):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = object_store(root)
        for files in batches:
            readable = []
            for key in files["target_key"]:
                with filesystem.open_input_stream(f"{base}/{key}", compression=None) as stream:
                    try:
                        for _ in read_bytes(key, stream):
                            pass
                        readable.append(True)
                    except DAMAGED:
                        readable.append(False)
            yield files.assign(readable=readable)
    return check


def _lines(root: str):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = object_store(root)
        for files in batches:
            for file in files.to_dict("records"):
                with filesystem.open_input_stream(f"{base}/{file['target_key']}", compression=None) as stream:
                    rest = b""
                    for piece in read_bytes(file["target_key"], stream):
                        *whole, rest = (rest + piece).split(b"\n")
                        yield pd.DataFrame({**file, "line": [x.decode("utf-8", "replace") for x in whole]}, dtype=object)
                    if rest:
                        yield pd.DataFrame({**file, "line": [rest.decode("utf-8", "replace")]}, dtype=object)
    return lines


def _documents(root: str):
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = object_store(root)
        for files in batches:
            for file in files.to_dict("records"):
                with filesystem.open_input_stream(f"{base}/{file['target_key']}", compression=None) as stream:
                    body = b"".join(read_bytes(file["target_key"], stream))
                yield pd.DataFrame({**file, "body": [body.decode("utf-8", "replace")]}, dtype=object)
    return documents


def _with(files: DataFrame, column: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema] + [column])


def _spread(files: DataFrame) -> DataFrame:
    """Few rows stand for much data: deal them out to all tasks."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "target_key")


def check_files(files: DataFrame, root: str) -> DataFrame:
    """The rows (``target_key`` and text columns) with ``readable``: whether the file can be read to its end."""
    return _spread(files).mapInPandas(_check(root), _with(files, "readable boolean"))


def stored_lines(files: DataFrame, root: str) -> DataFrame:
    """One row per line of each readable file, with the file's columns; ``\\n`` ends a line, which the last may lack."""
    return _spread(files).mapInPandas(_lines(root), _with(files, "line string"))


def stored_documents(files: DataFrame, root: str) -> DataFrame:
    """One row per readable file, with its columns and its whole text as ``body``."""
    return _spread(files).mapInPandas(_documents(root), _with(files, "body string"))
