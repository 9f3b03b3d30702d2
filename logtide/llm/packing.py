"""Pack documents into token sequences whose source mixture follows target shares.

Each source is a queue of tokens. A window of several sequences takes tokens from
every queue in turn, as many as its share of the window; the fraction of a
token that a queue was short stays on its account (its deficit) and is paid in a
later window. Because documents may be cut anywhere, the account after any number of
windows follows from the shares alone, so the place of every token is computed
from its position in its queue, and documents of all partitions are packed in
parallel. When a queue runs dry, one window takes what is left and the
others continue by their shares.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.tokens import encoder
from logtide.llm.work import materialize, small_batches

LENGTH = 2048
WINDOW = 64
END_ID = 1


@dataclass
class Phase:
    """A run of equal windows: ``size`` tokens each, of which queue i takes the share ``parts[i]``."""
    window: int
    count: int
    size: int
    parts: list[int]
    starts: list[int]
    sums: list[int] = field(init=False)

    def __post_init__(self):
        self.sums = [0, *accumulate(self.parts)]

    def before(self, bound: int, windows: int) -> int:
        """Tokens that the queues below ``bound`` have delivered after so many windows."""
        return self.sums[bound] * self.size * windows // self.sums[-1]

    def taken(self, queue: int, windows: int) -> int:
        return self.before(queue + 1, windows) - self.before(queue, windows)


def _last_window(left: list[int], shares: list[int], size: int) -> list[int]:
    """Split one window over the queues by share, none giving more than it has."""
    size, takes = min(size, sum(left)), [0] * len(left)
    while (missing := size - sum(takes)) > 0:
        open_ = [i for i in range(len(left)) if left[i] > takes[i]]
        total = sum(shares[i] for i in open_) or len(open_)
        for i in open_:
            more = min(left[i] - takes[i], missing * (shares[i] if total != len(open_) else 1) // total)
            takes[i] += more
        if sum(takes) == size - missing:  # less than a token each
            for i in open_[:missing]:
                takes[i] += 1
    return takes


def plan_windows(totals: list[int], shares: list[int], size: int) -> list[Phase]:
    """Phases that take all tokens of all queues; only the last window can be short."""
    left, phases, window = list(totals), [], 0
    while sum(left):
        parts = [s if n else 0 for s, n in zip(shares, left)]
        if not sum(parts):
            parts = list(left)
        starts = [t - n for t, n in zip(totals, left)]
        count = min(n * sum(parts) // (size * p) for n, p in zip(left, parts) if p)
        phase = Phase(window, count, size, parts, starts)
        while phase.count and any(phase.taken(i, phase.count) > n for i, n in enumerate(left)):
            phase.count -= 1
        if not phase.count:
            takes = _last_window(left, parts, size)
            phase = Phase(window, 1, sum(takes), takes, starts)
        phases.append(phase)
        left = [n - phase.taken(i, phase.count) for i, n in enumerate(left)]
        window += phase.count
    return phases


def places(phases: list[Phase], queue: int, start: int, end: int, window: int, length: int
           ) -> Iterator[tuple[int, int, int, int]]:
    """``position, tokens, sequence, offset`` of the pieces that hold tokens ``start`` to ``end`` of a queue."""
    at = bisect_right(phases, start, key=lambda p: p.starts[queue]) - 1
    while start < end:
        phase = phases[at]
        done = start - phase.starts[queue]
        if not phase.parts[queue] or done >= phase.taken(queue, phase.count):
            at += 1
            continue
        n = min(phase.count - 1, done * phase.sums[-1] // (phase.size * phase.parts[queue]))
        while phase.taken(queue, n) > done:
            n -= 1
        while phase.taken(queue, n + 1) <= done:
            n += 1
        ahead = phase.before(queue, n + 1) - phase.before(queue, n)
        place = ahead + done - phase.taken(queue, n)
        stop = min(end, start + phase.taken(queue, n + 1) - done)
        while start < stop:
            take = min(stop - start, length - place % length)
            yield start, take, (phase.window + n) * window + place // length, place % length
            start, place = start + take, place + take


def _encode(path: str, end_id: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, sums = TaskContext.get().partitionId(), {}
        end = end_id.to_bytes(4, "little")
        for rows in batches:
            ids = [x + end for x in encoder(path).encode([t or "" for t in rows["text"]])]
            starts = []
            for queue, x in zip(rows["queue"], ids):
                starts.append(sums.get(queue, 0))
                sums[queue] = starts[-1] + len(x) // 4
            yield pd.DataFrame({"doc_id": rows["doc_id"], "queue": rows["queue"], "part": part, "start": starts,
                                "tokens": [len(x) // 4 for x in ids], "ids": ids})
    return encode


def _cut(phases: list[Phase], queues: dict[str, int], window: int, length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for doc_id, queue, first, tokens, ids in rows[["doc_id", "queue", "first", "tokens", "ids"]].itertuples(
                    index=False, name=None):
                for at, n, sequence, offset in places(phases, queues[queue], first, first + tokens, window, length):
                    at -= first
                    made.append((doc_id, at, n, tokens, sequence, offset, ids[4 * at:4 * (at + n)]))
            yield pd.DataFrame(made, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return cut


def pack_documents(documents: DataFrame, tokenizer_path: str, shares: dict[str | None, int] | None = None,
                   length: int = LENGTH, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of the documents (``doc_id``, ``source``, ``text``), placed in sequences of ``length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: ``ids`` are
    the piece's little-endian unsigned 32-bit token ids, ``start`` its place in the
    document of ``doc_tokens`` ids, the last of which is ``end_id``. Every id lies in
    exactly one piece, and all sequences but the last are full. ``shares`` are the
    weights of the sources in every window of ``window`` sequences; by default each
    source's share of all tokens, so that all queues end together; sources without
    a weight come last. A null source is a queue of its own, null text is empty,
    repeated rows are packed again, and an empty table gives an empty result. One
    row per source is gathered on the driver.
    """
    spark = documents.sparkSession
    small_batches(spark)
    kind = documents.schema["doc_id"].dataType.simpleString()
    queue = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    encoded = materialize(documents.select("doc_id", queue.alias("queue"), "text").mapInPandas(
        _encode(tokenizer_path, end_id),
        f"doc_id {kind}, queue string, part int, start long, tokens long, ids binary"), "pack-encoded")
    parts = materialize(encoded.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens")), "pack-parts")
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(parts.select("queue", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")),
                        "pack-bases")
    totals = {r["queue"]: r["tokens"] for r in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    queues = {q: i for i, q in enumerate(sorted(totals))}
    sizes = [totals[q] for q in queues]
    weights = sizes if shares is None else [shares.get(q[1:] if q else None, 0) for q in queues]
    phases = plan_windows(sizes, weights, window * length)
    placed = encoded.join(bases, ["queue", "part"]).select(
        "doc_id", "queue", (F.col("base") + F.col("start")).alias("first"), "tokens", "ids")
    return placed.mapInPandas(_cut(phases, queues, window, length), f"doc_id {kind}, start long, length long,"
                              " doc_tokens long, sequence_id long, offset long, ids binary")
