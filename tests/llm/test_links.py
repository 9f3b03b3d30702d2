"""Groups of linked items, and the work tables left behind by finding them."""

from __future__ import annotations

import random
from pathlib import Path

import pandas as pd
import pytest

from logtide.llm import links, near_dedup, work
from logtide.session import local_path


def brute_groups(pairs):
    group = {n: n for pair in pairs for n in pair}
    while moved := [(a, b) for a, b in pairs if group[a] != group[b]]:
        for a, b in moved:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("held", [7, 1 << 20])
def test_groups_equal_brute_force(spark, monkeypatch, held):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(300)]  # a long chain
    pairs += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    pairs = [(a, b) for a, b in pairs if a != b]
    monkeypatch.setattr(links, "HELD_LINKS", held)
    edges = spark.createDataFrame(rng.sample(pairs, len(pairs)), "a long, b long").repartition(5)
    got = links.connected_groups(edges)
    assert sorted(map(tuple, got.collect())) == sorted(brute_groups(pairs).items())


def test_groups_without_python_equal_brute_force(spark):
    rng = random.Random(6)
    pairs = [(i, i + 1) for i in range(20)] + [(rng.randrange(100, 140), rng.randrange(100, 140)) for _ in range(25)]
    pairs = [(a, b) for a, b in pairs if a != b]
    edges = spark.createDataFrame(pairs, "a long, b long").repartition(3)
    assert sorted(map(tuple, links.connected_groups(edges, python=False).collect())) == sorted(brute_groups(pairs).items())


def test_a_chain_is_merged_by_the_tasks_that_hold_it(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(links, "materialize", lambda df, purpose: stored.append(purpose) or work.materialize(df, purpose))
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert links.connected_groups(edges).select("group").distinct().count() == 1
    assert len(stored) == 1


def test_links_dealt_over_many_partitions_are_merged_at_once(spark, monkeypatch):
    stored, settings = [], {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    before = {key: spark.conf.get(key) for key in settings}
    monkeypatch.setattr(links, "materialize", lambda df, purpose: stored.append(purpose) or work.materialize(df, purpose))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long").repartition(20)
        groups = {tuple(r) for r in links.connected_groups(edges).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert groups == {(i, 0) for i in range(201)} and len(stored) == 1


def test_a_finished_step_leaves_only_its_result(spark):
    before = work.materialize(spark.range(3), "step-before")

    def step():
        half = work.materialize(before.where("id > 0"), "step-half")
        return work.finish(lambda: work.materialize(half, "step-inner").selectExpr("id + 1 as id"), "step-part")

    result = work.finish(step, "step-result")
    assert sorted(r[0] for r in result.collect()) == [2, 3]
    assert before.count() == 3
    left = {p.name.rsplit("-", 1)[0] for p in Path(local_path(spark.sparkContext.getCheckpointDir())).glob("step-*")}
    assert left == {"step-before", "step-result"}


def test_comparing_pairs_cuts_no_text_again(monkeypatch):
    common = " ".join(f"w{i}" for i in range(100))
    texts = pd.DataFrame({"row_id": [0, 1, 2], "text": [f"{common} one", f"{common} two", "something else"]})
    made = pd.concat(near_dedup._shingled(iter([texts]))).set_index("row_id")["shingles"]
    monkeypatch.setattr(near_dedup, "text_shingles", None)
    pairs = pd.DataFrame({"a": [1, 2, 2], "b": [0, 0, 1]})
    pairs = pairs.assign(shingles_a=made[pairs["a"]].tolist(), shingles_b=made[pairs["b"]].tolist())
    similar = pd.concat(near_dedup._overlap(iter([pairs])))
    assert similar.values.tolist() == [[1, 0]]
