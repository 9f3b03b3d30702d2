"""Token files and packing: exact round trips. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtide.llm import packing, token_files
from logtide.llm.tokens import Encoder, default_tokenizer

PIECES = ["a", "B", "é", "ß", " ", "  ", "\n", "\t", ".", ",", "'", "'s", "'the", "!?", "1", "23", "½", "_", "-", "Ω", "中", " ",
          "<|endoftext|>", "×", "\r\n", "the", "ing", "́", "’", "\x85", "​", "İ", "🙂"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(300)] + [None, "", "the cat " * 9000]


@pytest.fixture(scope="module")
def expected(texts):
    plain = Tokenizer.from_file(default_tokenizer())
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def table(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int").repartition(3)


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_special_tokens_in_texts(texts, expected):
    text = "a <|endoftext|> b"
    assert ids(Encoder(default_tokenizer()).encode([text])[0]) == [64, 220, 50256, 275]
    plain = ids(Encoder(default_tokenizer(), plain=True).encode([text])[0])
    assert 50256 not in plain and len(plain) == 9
    assert [ids(x) for x in Encoder(default_tokenizer()).encode([t or "" for t in texts])] == expected


def test_ids_beyond_16_bits_are_refused():
    with pytest.raises(ValueError, match="131071"):
        token_files.write_shard(np.array([70000, 5, 131071], np.uint32))


def test_token_files_round_trip(spark, work_dir, texts, expected):
    path = f"{work_dir}/tokens"
    token_files.write_token_files(table(spark, texts), path, default_tokenizer(), shard_tokens=3000)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for r, own in zip(rows, expected, strict=True):
        assert (r.start, r.n_tokens, ids(r.ids)) == (start, len(own) + 1, [*own, 2])
        start += r.n_tokens
    token_files.write_token_files(table(spark, ["a"]).where("doc_id < 0"), f"{work_dir}/none", default_tokenizer())
    assert token_files.read_token_files(spark, f"{work_dir}/none").count() == 0


def test_shards_shrink_and_read_from_anywhere():
    rng = np.random.default_rng(2)
    for data in (np.tile(rng.integers(0, 50_000, 40), 200), np.zeros(5000, int), rng.integers(0, 9, 3000), np.zeros(0, int),
                 np.array([7])):
        shard = token_files.write_shard(data.astype(np.uint32))
        assert np.array_equal(token_files.read_shard(shard), data)
        for start in range(0, len(data), 997):
            assert np.array_equal(token_files.read_shard(shard, start, 131), data[start:start + 131])
    assert len(token_files.write_shard(np.tile(np.arange(40), 200))) < 8000


def test_runs_and_deep_repeats_shrink_fully():
    rng = np.random.default_rng(3)
    for data in (np.full(30_000, 7), np.concatenate([np.full(rng.integers(1, 400), i % 3) for i in range(200)]),
                 np.tile(rng.integers(0, 50_000, 3000), 20)):
        sequence, rules, base = token_files.replace_pairs(data.astype(np.uint32))
        assert np.array_equal(token_files.expand(sequence, rules, base), data)
        _, uses = np.unique(np.stack((sequence[:-1], sequence[1:])), axis=1, return_counts=True)
        assert uses.max(initial=0) < token_files.LEAST_USES
    assert len(token_files.write_shard(np.full(30_000, 7, np.uint32))) < 300


def test_later_rounds_count_only_pairs_that_can_be_frequent(monkeypatch):
    rng = np.random.default_rng(4)
    data = rng.integers(0, 50_000, 40_000).astype(np.uint32)
    data[:4000] = np.tile(np.arange(40), 100)
    sort, sizes = np.sort, []
    monkeypatch.setattr(np, "sort", lambda x: sizes.append(len(x)) or sort(x))
    sequence, rules, base = token_files.replace_pairs(data)
    assert np.array_equal(token_files.expand(sequence, rules, base), data)
    assert len(sizes) > 3 and max(sizes[1:]) < sizes[0] / 5


def test_a_whole_shard_unfolds_each_symbol_only_once(monkeypatch):
    data = np.random.default_rng(4).integers(0, 9, 30_000).astype(np.uint32)
    shard, unfold, seen = token_files.write_shard(data), token_files._unfold, []
    monkeypatch.setattr(token_files, "_unfold", lambda symbols, *rest: seen.append(len(symbols)) or unfold(symbols, *rest))
    assert np.array_equal(token_files.read_shard(shard), data)
    base, rules = token_files._HEAD.unpack_from(shard)[3:5]
    assert seen == [base + rules]


def test_packing_places_every_token_once(spark, texts, expected):
    for shares in (None, {"s0": 5, "s1": 1}):
        rows = packing.pack_documents(table(spark, texts), default_tokenizer(), shares, length=128, window=8).collect()
        found: dict[int, list[int]] = {}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            assert r.start == len(found.setdefault(r.doc_id, [])) and r.doc_tokens == len(expected[r.doc_id]) + 1
            assert r.length == len(ids(r.ids)) > 0
            found[r.doc_id] += ids(r.ids)
        assert [found[i] for i in range(len(texts))] == [[*own, 1] for own in expected]
        ends: dict[int, int] = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert sorted(ends) == list(range(len(ends))) and all(ends[i] == 128 for i in range(len(ends) - 1))
    assert packing.pack_documents(table(spark, ["a"]).where("doc_id < 0"), default_tokenizer()).count() == 0


def test_every_window_holds_the_target_shares():
    totals, shares, size = [10_000, 3_000, 7_001], [5, 1, 2], 640
    phases = packing.plan_windows(totals, shares, size)
    taken = {}
    for queue, total in enumerate(totals):
        for _, n, sequence, _ in packing.places(phases, queue, 0, total, 5, 128):
            taken[sequence // 5, queue] = taken.get((sequence // 5, queue), 0) + n
    for window in range(phases[0].count):
        assert all(abs(taken[window, q] - size * s / 8) <= 1 for q, s in enumerate(shares))
    assert sum(taken.values()) == sum(totals)
