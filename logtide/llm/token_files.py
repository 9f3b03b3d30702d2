"""Store token ids as Re-Pair grammars, readable from any document on.

Documents are sorted by id and encoded; their ids are collected into shards of
about a million. In a shard, frequent adjacent pairs of ids are replaced by new
symbols, again and again; each replacement is a rule. A shard stores its rules,
the length each rule expands to, and the shortened sequence. Expansion lengths turn a
token position into a place in the sequence, so single documents can be decoded
without the rest. Shards are records of a Parquet table, which Spark writes and reads on
any storage, and which survives lost executors.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.tokens import encoder
from logtide.llm.work import small_batches

SHARD_TOKENS = 1 << 20
END_ID = 2
SYMBOLS = 1 << 16
ROUNDS, LEAST_USES = 8, 8
_TABLE_BITS = 18
_HEAD = struct.Struct("<4sHHIII")
_MAGIC = b"RPG1"


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Place of each pair in a hash table."""
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TABLE_BITS)


def replace_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """``sequence, rules, base``: symbol ``base + i`` stands for the two symbols of ``rules[i]``.

    Each round counts all adjacent pairs and replaces the most frequent ones, a more
    frequent pair before an overlapping rarer one, and every second one in a run of equal
    pairs. Rounds end when no pair is frequent or the symbols run out, which the first ``ROUNDS`` share.
    A pair that was not frequent never becomes so; later rounds only count the others and those with new symbols.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    if base > SYMBOLS:
        raise ValueError(f"token id {base - 1} does not fit a shard, whose symbols have 16 bits")
    sequence, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    live = np.arange(len(sequence) - 1)  # places of the pairs to count
    for turn in itertools.count():
        room = -(-(SYMBOLS - base - len(rules)) // max(ROUNDS - turn, 1))
        if room < 1:
            break
        pairs = (sequence.take(live) << np.uint32(16)) | sequence.take(live + 1)
        ordered = np.sort(pairs)
        # A frequent pair is one that the same pair follows so many places later.
        often = ordered[:1 - LEAST_USES][ordered[LEAST_USES - 1:] == ordered[:1 - LEAST_USES]]
        if not len(often):
            break
        start = np.flatnonzero(np.concatenate(([True], often[1:] != often[:-1])))
        uses, often = np.diff(np.append(start, len(often))), often[start]
        # Equally frequent pairs in no particular order: neighbours would block each other.
        chosen = often[np.lexsort((_slot(often), -uses))][:room]
        # Tables from slot to pair and rank; of pairs that meet in a slot the most frequent stays.
        slots = _slot(chosen[::-1])
        pair = np.zeros(1 << _TABLE_BITS, np.uint32)
        pair[0] = 1  # lies in another slot, as 0 does for all other empty slots
        pair[slots] = chosen[::-1]
        rank = np.zeros(1 << _TABLE_BITS, np.int32)
        rank[slots] = np.arange(len(chosen) - 1, -1, -1, dtype=np.int32)
        slots = _slot(pairs)
        hits = np.flatnonzero(pair.take(slots) == pairs)
        kind, hits = rank.take(slots.take(hits)), live.take(hits)
        found = np.full(len(sequence) + 1, len(chosen), np.int32)  # with an edge on both sides
        found[hits + 1] = kind
        # Runs of equal pairs; a run leaves the symbols at its ends to neighbours that are more frequent.
        first = np.flatnonzero(found[hits] != kind)
        start, stop, kind = hits[first], hits[np.append(first[1:], len(hits)) - 1] + 1, kind[first]
        start = start + (found[start] < kind)
        stop = stop - (found[stop + 1] < kind)
        uses = np.maximum(stop - start + 1, 0) // 2
        at = np.repeat(start - 2 * (np.cumsum(uses) - uses), uses) + 2 * np.arange(uses.sum())
        kind = np.repeat(kind, uses)
        is_used = np.bincount(kind, minlength=len(chosen)) > 0
        used, new = np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[kind]
        sequence[at] = base + len(rules) + new
        rules = np.concatenate((rules, np.stack((chosen[used] >> np.uint32(16), chosen[used] & np.uint32(0xFFFF)), 1)))
        frequent = np.zeros(1 << _TABLE_BITS, bool)
        frequent[_slot(often)] = True
        count = np.zeros(len(sequence), bool)
        count[live[frequent.take(slots)]] = True
        count[at] = count[np.maximum(at - 1, 0)] = True
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, live = sequence[keep], np.flatnonzero(count[keep][:-1])
    return sequence, rules, base


def _unfold(sequence: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Replace symbols by the two of their rules until only ids are left."""
    while len(at := np.flatnonzero(sequence >= base)):
        size = np.ones(len(sequence), np.int64)
        size[at] = 2
        place = np.cumsum(size) - size
        wider = np.empty(place[-1] + size[-1], np.uint32)
        wider[place] = sequence
        pair = rules[sequence[at] - base]
        wider[place[at]], wider[place[at] + 1] = pair[:, 0], pair[:, 1]
        sequence = wider
    return sequence


def expand(sequence: np.ndarray, rules: np.ndarray, base: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """Undo the replacements; ``lengths`` are the numbers of ids that the rules stand for, if known."""
    if len(sequence) <= base + len(rules):
        return _unfold(sequence.astype(np.uint32), rules, base)
    # Every symbol is unfolded once, and then copied to all its places.
    ids = _unfold(np.arange(base + len(rules), dtype=np.uint32), rules, base)
    size = np.concatenate((np.ones(base, np.int64), _lengths(rules, base) if lengths is None else lengths))
    begin = np.cumsum(size) - size
    size, begin = size[sequence], begin[sequence]
    return ids.take(np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum()))


def _lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """The number of ids that each rule stands for."""
    lengths = np.ones(base + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[base + i] = lengths[a] + lengths[b]
    return lengths[base:]


def write_shard(ids: np.ndarray) -> bytes:
    """A shard: header, rules, their expansion lengths, sequence; all little-endian."""
    sequence, rules, base = replace_pairs(ids)
    return b"".join((_HEAD.pack(_MAGIC, 1, 0, base, len(rules), len(sequence)), rules.astype("<u2").tobytes(),
                     _lengths(rules, base).astype("<u4").tobytes(), sequence.astype("<u2").tobytes()))


def read_shard(shard: bytes, start: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` ids of a shard from position ``start`` on (all, by default)."""
    magic, version, _, base, n_rules, n = _HEAD.unpack_from(shard)
    if magic != _MAGIC or version != 1:
        raise ValueError("not a token shard")
    at = _HEAD.size
    rules = np.frombuffer(shard, "<u2", 2 * n_rules, at).reshape(-1, 2)
    lengths = np.frombuffer(shard, "<u4", n_rules, at + 4 * n_rules)
    sequence = np.frombuffer(shard, "<u2", n, at + 8 * n_rules)
    if start == 0 and count is None:
        return expand(sequence, rules, base, lengths)
    size = np.ones(n, np.int64)
    size[sequence >= base] = lengths[sequence[sequence >= base] - base]
    ends = np.cumsum(size)
    stop = (ends[-1] if n else 0) if count is None else start + count
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = ends[first - 1] if first else 0
    return expand(sequence[first:last], rules, base, lengths)[start - skipped:stop - skipped]


def _collect(path: str, end_id: int, shard_tokens: int):
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, end, first = TaskContext.get().partitionId(), end_id.to_bytes(4, "little"), 0
        doc_ids, waiting, held = [], [], 0

        def shard() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(waiting), "<u4")
            return pd.DataFrame({"part": [part], "first": [first], "tokens": [len(ids)], "doc_ids": [doc_ids],
                                 "sizes": [[len(x) // 4 for x in waiting]], "shard": [write_shard(ids)]})

        for rows in batches:
            for doc_id, x in zip(rows["doc_id"], encoder(path).encode([t or "" for t in rows["text"]])):
                doc_ids.append(doc_id)
                waiting.append(x + end)
                held += len(x) // 4 + 1
                if held >= shard_tokens:
                    yield shard()
                    first, doc_ids, waiting, held = first + held, [], [], 0
        if waiting:
            yield shard()
    return collect


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode the documents (``doc_id``, ``text``) in ascending ``doc_id`` order into shards under ``path``.

    Null text counts as empty; each document ends with ``end_id``. The ids of the
    tokenizer must be below 65,536; a larger one is an error. Repeated rows are written again; an empty table
    gives no shards. A document longer than a shard gets one of its own.
    """
    small_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(_collect(tokenizer_path, end_id, shard_tokens),
                        f"part int, first long, tokens long, doc_ids array<{kind}>, sizes array<long>, shard binary"
                        ).write.parquet(path)


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for first, doc_ids, sizes, shard in rows[["first", "doc_ids", "sizes", "shard"]].itertuples(index=False, name=None):
            ids = read_shard(shard).astype("<u4").tobytes()
            ends = np.cumsum(sizes)
            yield pd.DataFrame({"doc_id": doc_ids, "start": first + ends - sizes, "n_tokens": sizes,
                                "ids": [ids[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), sizes)]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document.

    ``start`` counts the ids of all documents before it, and ``ids`` are its
    little-endian unsigned 32-bit ids.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One number per written partition, not per document.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    bases, total = [], 0
    for r in parts:
        bases.append((r["part"], total))
        total += r["tokens"]
    known = spark.createDataFrame(bases, "part int, base long")
    placed = shards.join(known, "part").select((F.col("base") + F.col("first")).alias("first"), "doc_ids", "sizes", "shard")
    return placed.mapInPandas(_decode, f"doc_id {kind}, start long, n_tokens long, ids binary")
