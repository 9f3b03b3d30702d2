"""A Merkle tree over a dataset, with a proof for every record.

Each source has a tree over its records in order of their ids, and the roots of
these trees have one more above them. Trees are evaluated by time-forward
processing: nodes are labelled by level and place, and a priority queue ordered by
label delivers the digests of children to their parents, so a node is computed when
all it needs has arrived. Records are handled in blocks of neighbouring leaves: inside a
block the queue is a heap; what leaves a block is written to a table, which Spark sorts by
label for the next round. A second sweep goes through the same blocks in reverse and
delivers to every node the part of its proof that lies above it.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.work import materialize, small

FANOUT = 3
# Levels of a block, which so has FANOUT ** BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 6
HERE = "*"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields in order, each as its length in UTF-8 bytes, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(HERE), node), 256))


def _digest(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def _height(nodes: int) -> int:
    """Levels above so many nodes until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def _sweep(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Root of a block, and ``level, place, children`` of its inner nodes in the order in which they were computed."""
    if not levels:
        return leaves[0], []
    queue = [(1, i // FANOUT, i, leaf) for i, leaf in enumerate(leaves)]  # ordered, so already a heap
    done = []
    while True:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        done.append((level, place, children))
        if level == levels:
            return _digest(children), done
        heapq.heappush(queue, (level + 1, place // FANOUT, place, _digest(children)))


def _proofs(done: list[tuple[int, int, list[str]]], leaves: int, above: list[str]) -> list[list[str]]:
    """The proof of every leaf of a block, by sending what lies above each node down to its children."""
    waiting: dict[tuple[int, int], tuple] = {}
    for level, place, children in reversed(done):
        rest = waiting.pop((level, place), None)
        for i in range(len(children)):
            step = "".join([*children[:i], HERE, *children[i + 1:]])
            waiting[level - 1, place * FANOUT + i] = (step, rest)
    proofs = []
    for i in range(leaves):
        steps, link = [], waiting.get((0, i))
        while link:
            steps.append(link[0])
            link = link[1]
        proofs.append(steps + above)
    return proofs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Rows sorted by tree and block, cut into tables of whole blocks, with the first and last row of each."""
    left = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if left is None else pa.concat_tables([left, rows]).combine_chunks()
        tree, block = rows["tree"].to_numpy(), rows["block"].to_numpy()
        starts = [0, *(np.flatnonzero((tree[1:] != tree[:-1]) | (block[1:] != block[:-1])) + 1).tolist()]
        if starts[1:]:
            yield rows.slice(0, starts[-1]), list(zip(starts, starts[1:]))
        left = rows.slice(starts[-1])
    if left is not None and len(left):
        yield left, [(0, len(left))]


def _up(block_levels: int):
    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, blocks in _blocks(batches):
            tree, block, nodes, digest = (rows[c].to_pylist() for c in ("tree", "block", "nodes", "digest"))
            made = []
            for a, b in blocks:
                levels = min(block_levels, _height(nodes[a]))
                made.append((tree[a], block[a], -(-nodes[a] // FANOUT ** levels), _sweep(digest[a:b], levels)[0]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made)], ["tree", "place", "nodes", "digest"])
    return up


def _down(block_levels: int):
    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every block begins with the row that brings what lies above it."""
        for rows, blocks in _blocks(batches):
            nodes, digest, subroot, sent = (rows[c].to_pylist() for c in ("nodes", "digest", "subroot", "proof"))
            proofs = []
            for a, b in blocks:
                done = _sweep(digest[a + 1:b], min(block_levels, _height(nodes[a + 1])))[1]
                proofs += _proofs(done, b - a - 1, sent[a])
                subroot[a + 1:b] = [subroot[a]] * (b - a - 1)
            rows = rows.set_column(rows.column_names.index("subroot"), "subroot", pa.array(subroot, pa.string()))
            rows = rows.filter(pc.greater_equal(rows["place"], 0)).drop_columns(["block", "nodes"])
            rows = rows.set_column(rows.column_names.index("proof"), "proof", pa.array(proofs, pa.list_(pa.string())))
            yield from rows.combine_chunks().to_batches()
    return down


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _layers(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Nodes ``tree, place, nodes, digest``, and the tops of their blocks, and so on until each tree has one node."""
    layers = [nodes]
    while (layers[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        rows = _by_block(layers[-1].select("tree", "place", F.expr(f"place div {FANOUT ** block_levels}").alias("block"), "nodes", "digest"))
        layers.append(materialize(rows.mapInArrow(_up(block_levels), "tree long, place long, nodes long, digest string"), "manifest-nodes"))
    return layers


def _deliver(layers: list[DataFrame], proofs: DataFrame, block_levels: int) -> DataFrame:
    """Send ``tree, place, subroot, proof`` of the topmost layer down to the lowest, which keeps all its columns."""
    for i, layer in enumerate(reversed(layers[:-1])):
        sent = proofs.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "subroot", "proof")
        rows = _by_block(layer.withColumn("block", F.expr(f"place div {FANOUT ** block_levels}")).unionByName(sent, allowMissingColumns=True))
        made = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("block", "nodes"))
        proofs = rows.mapInArrow(_down(block_levels), made)
        if i < len(layers) - 2:
            proofs = materialize(proofs, "manifest-proofs")
    return proofs


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``rank`` (from 0) in the given order, stored."""
    # Each written partition is one range of the order; numbers inside it are counted on from those before it.
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return placed.withColumn("part", part).join(F.broadcast(bases), "part").withColumn(
        "rank", F.col("base") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("at", "part", "base")


def prove_records(records: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, str | None]:
    """A proof for every record of ``doc_id, source, leaf`` (its digest), and the root over all of them.

    Returns the records with all their columns and ``subroot`` (the root of their source) and
    ``proof``: one text per level from the leaf to the root, with the digests that are
    hashed together there and ``*`` in the place of the record's own. Null is a source
    of its own and comes first, as do null ids. Records with equal ids are ordered by
    their digests; repeated records are leaves of their own. Without records there is no
    root. Only the root comes to the driver. The names ``tree``, ``place``, ``nodes``,
    ``digest``, ``subroot`` and ``proof`` must be free.
    """
    # Null sorts before every source, and joins.
    records = materialize(records.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "manifest-leaves")
    ranked = _ranked(records, "queue", "doc_id", "leaf")
    trees = materialize(ranked.groupBy("queue").agg(F.min("rank").alias("tree"), F.count("*").alias("nodes")), "manifest-trees")
    leaves = ranked.join(small(trees), "queue").withColumn("place", F.col("rank") - F.col("tree")).withColumn(
        "digest", F.col("leaf")).drop("queue", "rank")
    below = _layers(materialize(leaves, "manifest-leaves"), block_levels)
    # The roots of the sources are the leaves of the last tree.
    subroots = _ranked(below[-1].select(F.col("tree").alias("from"), "digest"), "from")
    above = _layers(materialize(subroots.select("from", F.lit(0).cast("long").alias("tree"), F.col("rank").alias("place"),
                                                F.lit(trees.count()).alias("nodes"), "digest"), "manifest-subroots"),
                    block_levels)
    root = above[-1].select("digest").first()
    none = [F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("proof")]
    proofs = _deliver(above, above[-1].select("*", *none), block_levels)
    proofs = materialize(proofs.select(F.col("from").alias("tree"), F.lit(0).cast("long").alias("place"),
                                       F.col("digest").alias("subroot"), "proof"), "manifest-proofs")
    if len(below) == 1:  # every source has one record, which is its own root
        proved = below[0].join(proofs, ["tree", "place"])
    else:
        proved = _deliver(below, proofs, block_levels)
    return proved.select(*[c for c in records.columns if c != "queue"], "subroot", "proof"), root and root["digest"]
