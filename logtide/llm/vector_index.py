"""Approximate nearest neighbours by cosine, over robust-pruned proximity graphs.

Vectors are dealt into shards of bounded size, and each shard gets a directed graph.
Points join it in growing batches: a greedy beam search through the graph so
far proposes neighbours, and pruning keeps the nearest one, drops those that it leads
to anyway (closer to it than to the point, by a factor), and so on, which leaves few
but diverse edges. A query walks every shard's graph with the same beam search, and
the best hits of all shards are its result. Equal vectors are one node of a graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.work import materialize

SHARD_ROWS = 8192
QUERY_BLOCK = 16384
DEGREE, BEAM, RELAX = 32, 64, 1.4
QUERY_BEAM = 128
ENTRIES = 256
_BATCH, _WIDTH = 2048, 4


def beam_search(unit: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int = BEAM
                ) -> tuple[np.ndarray, np.ndarray]:
    """``nodes, distances`` of the ``beam`` nearest nodes met per query, nearest first; -1 where fewer were met.

    A search begins at the nearest few of the ``entries``, so that it starts in the right region.
    """
    n, ahead = len(queries), np.arange(_WIDTH)
    nodes, distance = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    open_, seen = np.zeros((n, beam), bool), np.zeros((n, len(unit) + 1), bool)
    apart = 1 - queries @ unit[entries].T
    near = np.argsort(apart, axis=1, kind="stable")[:, :_WIDTH]
    starts = near.shape[1]
    nodes[:, :starts], distance[:, :starts], open_[:, :starts] = entries[near], np.take_along_axis(apart, near, 1), True
    np.put_along_axis(seen, entries[near], True, 1)
    seen[:, -1] = True
    active = np.arange(n)
    while len(active):
        # The nearest few nodes whose edges were not followed yet.
        near = np.argsort(~open_[active], axis=1, kind="stable")[:, :_WIDTH]
        real = np.take_along_axis(open_[active], near, 1)
        open_[active[:, None], near] = False
        start = np.where(real, np.take_along_axis(nodes[active], near, 1), -1)
        found = np.where(start[:, :, None] >= 0, edges[start], -1).reshape(len(active), len(ahead) * edges.shape[1])
        found = np.sort(found, axis=1)
        new = ~seen[active[:, None], found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[active[:, None], found] = True
        row, column = np.nonzero(new)
        apart = np.full(found.shape, np.inf, np.float32)
        apart[row, column] = 1 - np.einsum("ij,ij->i", unit[found[row, column]], queries[active[row]])
        distances = np.concatenate((distance[active], apart), 1)
        best = np.argsort(distances, axis=1, kind="stable")[:, :beam]
        nodes[active] = np.take_along_axis(np.concatenate((nodes[active], found), 1), best, 1)
        open_[active] = np.take_along_axis(np.concatenate((open_[active], new), 1), best, 1)
        distance[active] = np.take_along_axis(distances, best, 1)
        active = active[open_[active].any(axis=1)]
    return np.where(np.isfinite(distance), nodes, -1), distance


def prune(unit: np.ndarray, points: np.ndarray, nodes: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` near and diverse nodes out of each point's candidates; -1 fills the rest."""
    vectors = unit[nodes]
    distance = 1 - np.einsum("ijk,ik->ij", vectors, unit[points])
    left = (nodes >= 0) & (nodes != points[:, None])
    chosen, every = np.full((len(points), degree), -1), np.arange(len(points))
    for place in range(degree):
        if not left.any():
            break
        nearest = np.where(left, distance, np.inf).argmin(axis=1)
        some = left[every, nearest]
        chosen[some, place] = nodes[every, nearest][some]
        between = 1 - np.einsum("ijk,ik->ij", vectors, vectors[every, nearest])
        left &= ~((RELAX * between <= distance) & some[:, None])
        left[every, nearest] = False
    return chosen


def _link_back(unit: np.ndarray, edges: np.ndarray, points: np.ndarray) -> None:
    """Add an edge back from each neighbour of the points, pruning where a node then has too many."""
    start, end = np.repeat(points, edges.shape[1]), edges[points].ravel()
    start, end = start[end >= 0], end[end >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", unit[start], unit[end]), end))
    start, end = start[order], end[order]
    nodes, first, count = np.unique(end, return_index=True, return_counts=True)
    rank = np.arange(len(end)) - np.repeat(first, count)
    near = rank < BEAM
    more = np.full((len(nodes), BEAM), -1)
    more[np.repeat(np.arange(len(nodes)), count)[near], rank[near]] = start[near]
    edges[nodes] = prune(unit, nodes, np.concatenate((edges[nodes], more), 1))


def _unreached(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Nodes that no path from the entries leads to."""
    reached = np.zeros(len(edges) + 1, bool)
    reached[-1] = True
    front = entries
    while len(front):
        reached[front] = True
        front = np.unique(edges[front])
        front = front[~reached[front]]
    return np.flatnonzero(~reached[:-1])


def build_graph(unit: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``edges, entries``: a row of neighbours per vector of length 1, and the nodes where searches can begin."""
    n = len(unit)
    order = np.random.default_rng(seed).permutation(n)
    done = min(n, ENTRIES)
    first = order[:done]
    if n <= DEGREE + 1:
        every = [[j for j in range(n) if j != i] + [-1] * (DEGREE + 1 - n) for i in range(n)]
        return np.array(every).reshape(n, DEGREE), first
    edges = np.full((n, DEGREE), -1)
    edges[first] = prune(unit, first, np.broadcast_to(first, (done, done)))
    while done < n:
        points = order[done:done + min(done, _BATCH)]
        nodes, _ = beam_search(unit, edges, first, unit[points])
        edges[points] = prune(unit, points, nodes)
        _link_back(unit, edges, points)
        done += len(points)
    return edges, np.concatenate((first, _unreached(edges, first)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return scaled / np.sqrt((scaled * scaled).sum(axis=1))[:, None]


def _build(neighbours: int):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        vectors = _matrix(rows["vector"])
        _, first, node = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(),
                                   return_index=True, return_inverse=True)
        ids: list[list[int]] = [[] for _ in first]
        for vec_id, at in zip(rows["vec_id"], node):
            # Repeated rows follow each other; more ids than this can't be among a query's nearest.
            if len(ids[at]) <= neighbours and ids[at][-1:] != [vec_id]:
                ids[at].append(vec_id)
        edges, entries = build_graph(_unit(vectors[first]).astype(np.float32))
        return pd.DataFrame({"width": rows["width"].iloc[0], "shard": rows["shard"].iloc[0], "node": np.arange(len(first)),
                             "entry": np.isin(np.arange(len(first)), entries), "vec_ids": ids, "vector": list(vectors[first]), "edges": list(edges)})
    return build


def _search(neighbours: int):
    def search(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        made = []
        if len(graph) and len(queries):
            graph = graph.sort_values("node")
            unit, wanted = _unit(_matrix(graph["vector"])), _unit(_matrix(queries["vector"]))
            nodes, _ = beam_search(unit.astype(np.float32), np.stack(graph["edges"].to_numpy()), np.flatnonzero(graph["entry"]),
                                   wanted.astype(np.float32), QUERY_BEAM)
            ids = graph["vec_ids"].tolist()
            for query_id, vector, near in zip(queries["vec_id"].tolist(), wanted, nodes):
                near = near[near >= 0]
                scores = (unit[near] * vector).sum(axis=1)  # row by row, so that equal vectors score the same in all shards
                hits = sorted((-s, i) for s, at in zip(scores.tolist(), near.tolist()) for i in ids[at] if i != query_id)
                best: dict[int, float] = {}
                for s, i in hits:  # an id with several vectors counts by its nearest
                    if len(best) == neighbours:
                        break
                    best.setdefault(i, -s)
                made += [(query_id, i, s) for i, s in best.items()]
        return pd.DataFrame(made, columns=["query_id", "vec_id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The nearest rows of ``vectors`` found for each row of ``queries`` (both ``vec_id``, ``embedding``).

    Returns ``query_id, rank, vec_id, score``: up to ``neighbours`` rows per query by
    falling cosine, ties by rising ``vec_id``; a row is no neighbour of itself. Vectors
    that are null, empty, zero, or hold null or non-finite components take no part,
    and vectors of different lengths are never compared. Repeated rows count once, and a
    ``vec_id`` with several vectors counts by the nearest of them; other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("width"))
        return df.where("""exists(vector, x -> x != 0) and not exists(vector, x -> x is null or isnan(x)
                           or abs(x) = double('infinity'))""")

    vectors, queries = usable(vectors), materialize(usable(queries), "nearest-queries")
    widths = vectors.groupBy("width").agg(F.count("*").alias("rows"))
    shards = materialize(widths.select("width", F.expr(f"cast(ceil(rows / {shard_rows}) as int)").alias("shards")),
                         "nearest-shards")
    blocks = queries.groupBy("width").agg(F.expr(f"cast(ceil(count(*) / {QUERY_BLOCK}) as int)").alias("blocks"))
    graphs = materialize(
        vectors.join(shards, "width").withColumn("shard", F.expr("cast(pmod(xxhash64(vec_id), shards) as int)"))
        .select("vec_id", "vector", "width", "shard").groupBy("width", "shard").applyInPandas(
            _build(neighbours), "width int, shard int, node int, entry boolean, vec_ids array<long>, vector array<double>,"
                                " edges array<int>"), "nearest-graphs")
    # Every block of queries visits every shard; their number follows from the shard size, not from pairs of rows.
    visits = queries.join(shards, "width").join(blocks, "width").select(
        "vec_id", "vector", "width", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)").alias("block"),
        F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"))
    visited = graphs.join(blocks, "width").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")
    keys = ["width", "shard", "block"]
    hits = visited.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(
        _search(neighbours), "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
