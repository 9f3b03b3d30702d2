"""Join similar items: from shared buckets to verified links to connected groups.

Comparing all members of a bucket with each other would explode on large groups
of near copies. Instead every member is first compared with the smallest member
only, and the verified links are merged into groups. What is left to compare
are members of one bucket that still lie in different groups; within a group no
further link can change anything. While these pairs far outnumber the items and
new links turn up, each item is compared with a few more: the closest, by sketch, of
members picked at random from its buckets. All pairs that remain are compared; of
them, sketches rule out those far from similar before any text is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.work import finish, materialize, small

LANES = 16
PAIRS_PER_ITEM = 4
PICKS, CLOSEST = 8, 3
LEAST_FOUND = 0.01
# So many links a task merges at a time.
HELD_LINKS = 1 << 20


def merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes: from each one to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while len(open_ := np.flatnonzero(least[x] != least[y])):
        x, y = least[x[open_]], least[y[open_]]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least != (further := least[least])).any():
            least = further
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[moved], nodes[least[moved]]


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the links of a partition, and emit them whenever many are held."""
    waiting, held = [], 0
    for links in batches:
        waiting.append((links["a"].to_numpy(), links["b"].to_numpy()))
        held += len(links)
        if held >= HELD_LINKS:
            yield pd.DataFrame(dict(zip("ab", merge_links(*map(np.concatenate, zip(*waiting))))))
            waiting, held = [], 0
    if waiting:
        yield pd.DataFrame(dict(zip("ab", merge_links(*map(np.concatenate, zip(*waiting))))))


def _name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id, group`` of every node of a table whose links one task can hold."""
    if links := [(rows["a"].to_numpy(), rows["b"].to_numpy()) for rows in batches]:
        node, group = merge_links(*map(np.concatenate, zip(*links)))
        heads = np.unique(group)
        yield pd.DataFrame({"id": np.concatenate((node, heads)), "group": np.concatenate((group, heads))})


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is the smallest of its group."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty()


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link each node's neighbours (``larger``: those above it) to the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    seen = both.join(least.withColumn("least", F.least("a", "least")), "a")
    if larger:
        moved = seen.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = seen.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return materialize(moved.where("a != b").distinct(), "groups-links")


def connected_groups(edges: DataFrame, python: bool = True) -> DataFrame:
    """``id, group`` for every node of ``edges`` (``a``, ``b``); a group is named by its smallest node.

    Distributed union-find: tasks merge the links they hold, and then alternating star
    contractions move links to ever smaller neighbours until each group is a star
    around its smallest node. Up to ``HELD_LINKS`` links are merged by a single task, with no shuffle.
    Without ``python`` tasks merge nothing, and the contractions, which are built-in expressions, do all the work.
    """
    edges = edges.where("a != b")
    if python and edges.count() <= HELD_LINKS:
        kind = edges.schema["a"].dataType.simpleString()
        return materialize(edges.select("a", "b").coalesce(1).mapInPandas(_name, f"id {kind}, group {kind}"), "groups-named")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges.mapInPandas(_merge, edges.schema) if python else edges, "groups-links")
    while not _are_stars(edges):
        edges = _stars(_stars(edges, larger=True), larger=False)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())


def differing(lanes: int, other: str = "other_sketch") -> str:
    """SQL: in how many of so many registers ``sketch`` and ``other`` differ; both hold 4 bits of each, 16 to a number."""
    def count(i: int) -> str:
        x = f"(get(sketch, {i}) ^ get({other}, {i}))"
        return f"bit_count(({x} | {x} >>> 1 | {x} >>> 2 | {x} >>> 3) & {0x1111111111111111}L)"
    return " + ".join(count(i) for i in range(-(-lanes // LANES)))


def _unsettled(shared: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """``key, id, group, sketch, pairs`` where a bucket still spans several groups; ``pairs`` is the row's part of their pairs."""
    placed = shared.join(small(groups), "id", "left").withColumn("group", F.coalesce("group", "id"))
    placed = materialize(placed, "similar-placed")
    each = placed.groupBy("key", "group").agg(F.count("*").cast("double").alias("n"))
    spans = materialize(each.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.expr("n * n")).alias("same"), F.count("*").alias("groups"))
                        .where("groups > 1").select("key", F.expr("(n * n - same) / 2 / n").alias("pairs")), "similar-open")
    return placed.join(small(spans), "key").join(sketches, "id").select("key", "id", "group", "sketch", "pairs")


def _picked(rest: DataFrame, turn: int, lanes: int, most: int) -> DataFrame:
    """A few pairs ``a, b`` per item: the closest of the members picked from its buckets that lie in another group."""
    order = F.xxhash64("id", "key", F.lit(turn))
    picks = rest.groupBy("key", F.pmod(order, F.lit(PICKS)).alias("slot")).agg(
        F.min(F.struct(order.alias("order"), "id", "group", "sketch")).alias("pick"))
    picks = materialize(picks.select("key", *[F.col(f"pick.{c}").alias(f"other_{c}") for c in ("id", "group", "sketch")]),
                        "similar-picks")
    near = (rest.join(small(picks, 100_000), "key").where(F.expr(f"`group` != other_group and {differing(lanes)} <= {most}"))
            .select("id", F.struct(F.expr(differing(lanes)).alias("apart"), "other_id").alias("near")))
    # An item meets no more than PICKS members in each of its few buckets.
    closest = near.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("near")), 1, CLOSEST).alias("near"))
    return closest.select("id", F.explode("near.other_id").alias("other_id")).select(
        F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def similar_groups(buckets: DataFrame, verify: Callable[[DataFrame], DataFrame], sketches: DataFrame, lanes: int,
                   most: int, python: bool = True) -> DataFrame:
    """``id, group`` of all items linked to another one.

    ``buckets`` has ``key`` and ``id``; items that share a key are candidates.
    ``verify`` keeps the similar ones of a table of pairs ``a, b``. The stored table ``sketches``
    has ``id`` and ``sketch``, of whose ``lanes`` registers at most ``most`` differ between similar items.
    Without ``python`` links are merged by built-in expressions only.
    """
    first = materialize(buckets.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("key", "first"), "similar-first")
    shared = materialize(buckets.select("key", "id").join(small(first), "key"), "similar-shared")
    tried = materialize(shared.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(),
                        "similar-tried")
    links = finish(lambda: verify(tried), "similar-links")
    groups = finish(lambda: connected_groups(links, python), "similar-groups")
    shared, turn, found = shared.select("key", "id"), 0, None
    while True:
        rest = finish(lambda: _unsettled(shared, groups, sketches), "similar-rest")
        rows, pairs = rest.agg(F.count("*"), F.sum("pairs")).first()
        if not rows:
            return groups
        # Groups only grow, so a bucket that lies in one group stays settled.
        shared = rest.select("key", "id")
        if settle := pairs <= PAIRS_PER_ITEM * rows or found is not None and found < LEAST_FOUND * rows:
            other = rest.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "group", "sketch")])
            close = rest.join(other, "key").where(F.expr(f"`group` > other_group and {differing(lanes)} <= {most}"))
            again = close.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()
        else:
            again = _picked(rest, turn, lanes, most)
        again = materialize(again, "similar-tried")
        more = finish(lambda: verify(again), "similar-links")
        found = more.count()
        if found:
            known = groups.where("id != `group`").select(F.col("id").alias("a"), F.col("group").alias("b"))
            groups = finish(lambda: connected_groups(known.unionByName(more), python), "similar-groups")
        if settle:
            return groups
        turn += 1
