"""Near-duplicate documents by BagMinHash signatures of their word shingles.

Texts are multisets of five-word shingles, and their similarity is the weighted
Jaccard similarity: shared counts over joint counts. A BagMinHash signature
estimates it without bias: every shingle runs one Poisson process for each
interval of its count axis (0-1, 1-2, 2-4, 4-8, ...), at a rate equal to the
interval's length; each point falls on one count in the interval and on one register,
and a register keeps the earliest point whose count the shingle really
reaches. A process stops as soon as it is later than all registers of its text, so
most shingles cost one or two points. Registers are joined into bands; texts that
share a band are compared exactly, and of every group of linked texts one
document stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.links import similar_groups
from logtide.llm.shingles import counted, mix, text_shingles
from logtide.llm.work import finish, materialize, small, small_batches

SIMILARITY = 0.8
BANDS, ROWS = 21, 6
# A sketch keeps four bits of each register, sixteen registers to a number. Of 126 registers, texts of a
# similarity of 0.8 differ in 24 on average; 37 are three standard deviations more.
SKETCH = -(-BANDS * ROWS // 16)
MOST_DIFFERENT = 37


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """A row of ``registers`` arrival times per text; equal entries come from the same point."""
    times = np.full(texts * registers, np.inf)
    owner, seed, low, rate, reach = [], [], [], [], []
    level, below = 0, 0
    while len(has := np.flatnonzero(count > below)):
        owner.append(text[has])
        seed.append(mix(shingle[has] * np.uint64(64) + np.uint64(level)))
        low.append(np.full(len(has), below))
        rate.append(np.full(len(has), max(1, below)))
        reach.append(count[has])
        level, below = level + 1, max(1, 2 * below)
    if not owner:
        return times.reshape(texts, registers)
    owner, seed, low, rate, reach = (np.concatenate(x) for x in (owner, seed, low, rate, reach))
    now, made, step = np.zeros(len(owner)), 0, 1
    while len(owner):
        point = mix(seed[:, None] + np.arange(made + 1, made + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / rate[:, None]
        at = now[:, None] + np.cumsum(gap, axis=1)
        where = mix(point)
        register = (where & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers
        on = low[:, None] + 1 + (where >> np.uint64(32)).astype(np.int64) % rate[:, None]
        real = on <= reach[:, None]
        np.minimum.at(times, (owner[:, None] * registers + register)[real], at[real])
        now, made = at[:, -1], made + step
        alive = now < times.reshape(texts, registers).max(axis=1)[owner]
        owner, seed, low, rate, reach, now = (x[alive] for x in (owner, seed, low, rate, reach, now))
        step = min(2 * step, max(1, (1 << 20) // max(1, len(owner))))
    return times.reshape(texts, registers)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        text, shingle = text_shingles(rows["text"].tolist())
        text, shingle, count = counted(text, shingle)
        bits = signatures(text, shingle, count, len(rows), BANDS * ROWS).view(np.uint64).reshape(len(rows), BANDS, ROWS)
        keys = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for r in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, r])
        lanes = np.zeros((len(rows), 16 * SKETCH), np.uint64)
        lanes[:, :BANDS * ROWS] = mix(bits.reshape(len(rows), -1)) & np.uint64(15)
        sketch = np.bitwise_or.reduce(lanes.reshape(len(rows), SKETCH, 16) << np.arange(0, 64, 4, dtype=np.uint64), axis=2)
        # Two sums over the counted shingles tell equal multisets.
        sums = [np.zeros(len(rows), np.uint64) for _ in range(2)]
        for k, total in enumerate(sums):
            np.add.at(total, text, mix(shingle + np.uint64(k << 50)) * count.astype(np.uint64))
        yield pd.DataFrame({
            "row_id": rows["row_id"], "doc_id": rows["doc_id"],
            "size": np.bincount(text, count, len(rows)).astype(np.int64),
            "content": [a.tobytes() for a in np.stack(sums, axis=1)], "keys": list(keys.view(np.int64)),
            "sketch": list(sketch.view(np.int64))})


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different shingles of each text in ascending order, 40 bits each, above the 24 bits of their counts."""
    for rows in batches:
        text, shingle, count = counted(*text_shingles(rows["text"].tolist()))
        packed = (shingle << np.uint64(24)) | np.minimum(count, (1 << 24) - 1).astype(np.uint64)
        parts = np.split(packed, np.searchsorted(text, np.arange(1, len(rows))))
        yield pd.DataFrame({"row_id": rows["row_id"], "shingles": [p.tobytes() for p in parts]})


def _overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose texts' multisets of shingles overlap enough."""
    for rows in batches:
        n = len(rows)
        texts = rows["shingles_a"].tolist() + rows["shingles_b"].tolist()
        packed = np.frombuffer(b"".join(texts), np.uint64)
        text = np.repeat(np.arange(2 * n), [len(t) // 8 for t in texts])
        shingle, count = packed >> np.uint64(24), (packed & np.uint64((1 << 24) - 1)).astype(np.int64)
        totals = np.bincount(text, count, 2 * n)
        # Sort both texts of a pair side by side: a shared shingle lies next to its twin.
        order = np.argsort(((text % n).astype(np.uint64) << np.uint64(40)) | shingle, kind="stable")
        text, shingle, count = text[order], shingle[order], count[order]
        twin = (text[1:] == text[:-1] + n) & (shingle[1:] == shingle[:-1])
        shared = np.bincount(text[:-1][twin], np.minimum(count[1:], count[:-1])[twin], n)
        yield rows.loc[shared >= SIMILARITY * (totals[:n] + totals[n:] - shared), ["a", "b"]]


def _groups(numbered: DataFrame) -> DataFrame:
    """``row_id, doc_id, head`` (``doc_id`` and ``row_id`` of the document that stays) for a stored table of texts."""
    small_batches(numbered.sparkSession)
    texts = numbered.select("row_id", "doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = materialize(texts.mapInPandas(
        _sign, f"row_id long, doc_id {kind}, size long, content binary, keys array<long>,"
              " sketch array<long>"), "near-signed")
    # Equal multisets are merged before any comparison.
    different = materialize(signed.groupBy("content", "size").agg(
        F.min("row_id").alias("id"), F.min(F.struct("doc_id", "row_id")).alias("first"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")),
        "near-different")

    def verify(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("row_id")).distinct()
        ids = materialize(ids, "near-ids")
        # A text may be in many pairs: its shingles are made once.
        found = materialize(texts.join(small(ids), "row_id").select("row_id", "text").mapInPandas(
            _shingled, "row_id long, shingles binary"), "near-shingles")
        both = (pairs.join(found.toDF("a", "shingles_a"), "a").join(found.toDF("b", "shingles_b"), "b")
                .select("a", "b", "shingles_a", "shingles_b"))
        return both.mapInPandas(_overlap, "a long, b long")

    buckets = different.where("size > 0").select(F.explode("keys").alias("key"), "id")
    groups = finish(lambda: similar_groups(buckets, verify, different.select("id", "sketch"), BANDS * ROWS, MOST_DIFFERENT),
                    "near-groups")
    named = materialize(different.select("id", "content", "size", "first").join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id")), "near-named")
    heads = materialize(named.groupBy("group").agg(F.min("first").alias("head")), "near-heads")
    classes = materialize(named.join(heads, "group").select("content", "size", "head"), "near-classes")
    return signed.select("row_id", "doc_id", "content", "size").join(classes, ["content", "size"]).select(
        "row_id", "doc_id", "head")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near copies that each document (``doc_id``, ``text``) belongs to.

    Returns ``doc_id, group_id, kept``: documents linked by similarities of 0.8 or
    more, directly or through others, share ``group_id``, the smallest ``doc_id``
    among them, and that document stays. Texts without words (null, empty or
    punctuation only) are copies of each other. Repeated rows are copies too; only
    one of them is ``kept``. An empty table gives an empty result; other columns are
    ignored.
    """
    numbered = materialize(documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text"),
                           "near-documents")
    return _groups(numbered).select("doc_id", F.col("head.doc_id").alias("group_id"),
                                    (F.col("row_id") == F.col("head.row_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of every group of near copies, with all columns."""
    numbered = materialize(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")),
                           "near-documents")
    stay = _groups(numbered.select("row_id", "document.doc_id", "document.text")).where("row_id = head.row_id").select("row_id")
    return numbered.select("row_id", "document").join(stay, "row_id", "left_semi").select("document.*")
