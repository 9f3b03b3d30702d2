"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source shall appear target/size times on average. The whole
part of that ratio is taken for all of its documents; the fraction is an
inclusion probability. The cube method turns the probabilities into decisions
while keeping two totals fixed, the number of documents and the number of words:
it repeatedly moves the probabilities of three documents along the one direction
that changes neither total, until one of them reaches 0 or 1. Documents go
through this in blocks of bounded size; the dozen undecided documents of each block
meet in the next level. There the largest are settled first, since no few others
could make up for them, and the last dozen of a source are settled together so that
its words come closest to the target.
"""

from __future__ import annotations

import random
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.work import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 8192
LANDING = 10
LARGEST = 30
EDGE = 1e-9


def word_count(column: str = "text") -> F.Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return; null: 0."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> dict[str | None, float]:
    """Split the total size over the sources by weight, no source above ``most`` times its own size.

    Sources in code point order, null last, take the weights in turn. What a
    capped source cannot take is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = float(sum(sizes.values())), list(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def fly(sizes: list[int], chance: list[float], rng: random.Random, spare: int = 0) -> None:
    """Move ``chance`` in place until at most two entries lie strictly between 0 and 1.

    The sum of the chances and their sum weighted by size stay as they were. The
    last ``spare`` entries are left alone.
    """
    active: list[int] = []
    for new in range(len(chance) - spare):
        if not EDGE < chance[new] < 1 - EDGE:
            chance[new] = float(round(chance[new]))
            continue
        active.append(new)
        if len(active) < 3:
            continue
        a, b, c = active
        step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if step == (0, 0, 0):
            step = (1, -1, 0)
        up = min((1 - chance[i] if s > 0 else chance[i]) / abs(s) for i, s in zip(active, step) if s)
        down = min((chance[i] if s > 0 else 1 - chance[i]) / abs(s) for i, s in zip(active, step) if s)
        by = up if rng.random() * (up + down) < down else -down
        for i, s in zip(active, step):
            chance[i] = min(1.0, max(0.0, chance[i] + by * s))
            if not EDGE < chance[i] < 1 - EDGE:
                chance[i] = float(round(chance[i]))
        active = [i for i in active if 0 < chance[i] < 1]


def settle_largest(sizes: list[int], chance: list[float], count: int) -> None:
    """Decide the first ``count`` entries, and spread the words won or lost over the chances of the others."""
    missing = 0.0
    for i in range(min(count, len(sizes))):
        expected = missing + sizes[i] * chance[i]
        chance[i] = float(2 * expected >= sizes[i] > 0)
        missing = expected - sizes[i] * chance[i]
    open_ = [i for i in range(count, len(sizes)) if 0 < chance[i] < 1]
    shift = missing / max(1, sum(sizes[i] for i in open_))
    for i in open_:
        chance[i] = min(1.0, max(0.0, chance[i] + shift))


def land(sizes: list[int], chance: list[float]) -> None:
    """Decide the last open entries so that the words taken come closest to those expected."""
    open_ = [i for i, p in enumerate(chance) if 0 < p < 1]
    expected = sum(sizes[i] * chance[i] for i in open_)
    choices = [[i for k, i in enumerate(open_) if bits >> k & 1] for bits in range(1 << len(open_))]
    documents = sum(chance[i] for i in open_)
    best = min(choices, key=lambda taken: (abs(sum(sizes[i] for i in taken) - expected), abs(len(taken) - documents)))
    for i in open_:
        chance[i] = float(i in best)


def _decide(seed: int, level: int, last: bool):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        if last:
            chance = rows["chance"].tolist()
            settle_largest(rows["size"].tolist(), chance, min(LARGEST, len(rows) // 4))
            rows = rows.assign(chance=chance)
        # Documents of all sizes are left to settle the words still missing.
        spread = [i * len(rows) // LANDING for i in range(LANDING)] if len(rows) > LANDING else []
        rows = rows.iloc[[*sorted(set(range(len(rows))) - set(spread)), *spread]]
        sizes, chance = rows["size"].tolist(), rows["chance"].tolist()
        name = f"{seed}/{level}/{rows['queue'].iloc[0]}/{rows['block'].iloc[0]}"
        fly(sizes, chance, random.Random(zlib.crc32(name.encode())), LANDING)
        if last:
            land(sizes, chance)
        return rows.assign(chance=chance)
    return block


def _copies(sized: DataFrame, weights: tuple[int, ...], most: int, seed: int, block_rows: int) -> DataFrame:
    """``row_id, doc_id, size, source_size, target, copies`` for ``row_id, doc_id, source, size``."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    targets = source_targets({r["source"]: r["words"] for r in totals}, weights, most)
    spark = sized.sparkSession
    rows = []
    for queue, r in enumerate(sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))):
        ratio = targets[r["source"]] / r["words"] if r["words"] else 0.0
        whole = min(most, int(ratio + EDGE))
        rows.append((r["source"], queue, r["words"], targets[r["source"]], whole, max(0.0, ratio - whole),
                     -(-r["rows"] // block_rows)))
    sources = spark.createDataFrame(rows, "source string, queue int, source_size long, target double, whole int,"
                                          " chance double, blocks int")
    open_ = sized.join(sources, sized.source.eqNullSafe(sources.source)).drop("source").withColumn(
        "block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
    schema, level = open_.schema, 0
    most_blocks = max((r[-1] for r in rows), default=1)
    decided = None
    while True:
        last = most_blocks <= 1
        moved = materialize(open_.groupBy("queue", "block").applyInPandas(_decide(seed, level, last), schema),
                            "mix-level")
        now = moved if last else moved.where("chance in (0, 1)")
        decided = now if decided is None else decided.unionByName(now)
        if last:
            break
        # At most a dozen documents a block are left.
        level, most_blocks = level + 1, -(-(LANDING + 2) * most_blocks // block_rows)
        open_ = moved.where("chance not in (0, 1)").withColumn(
            "blocks", F.lit(most_blocks)).withColumn("block", F.expr("cast(pmod(xxhash64(doc_id, block), blocks) as int)"))
    return decided.select("row_id", "doc_id", "size", "source_size", "target",
                          (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each document (``doc_id``, ``source``, ``text``).

    Returns ``doc_id, size, source_size, target, copies``: its words, its source's
    words and target, and the number of copies (0 to ``most``). A null source is a
    source of its own. A source without words has the target 0 and is not taken;
    documents without words in other sources follow their source's ratio. The same
    rows and seed give the same result in any partitioning; repeated rows are
    separate documents; an empty table gives an empty result. One row per source
    is gathered on the driver, to share out the targets.
    """
    sized = materialize(documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "source",
                                         word_count().alias("size")), "mix-sizes")
    return _copies(sized, weights, most, seed, block_rows).drop("row_id")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                    seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents as the mix takes them, with all their columns; one taken twice gives two rows."""
    numbered = materialize(documents.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "source", word_count().alias("size"),
        F.struct("*").alias("document")), "mix-documents")
    copies = _copies(numbered.drop("document"), weights, most, seed, block_rows).where("copies > 0")
    return (numbered.select("row_id", "document").join(copies.select("row_id", "copies"), "row_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))
