"""Exact, near and line deduplication against brute force. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logtide.llm import exact_dedup, line_dedup, near_dedup

SCHEMA = "doc_id long, text string, row_id string, document string, keys int"
ODD = [None, None, "", " \n\t", "?!", "one", "One", "ONE", "É", "é", "a\nb", "word " * 30_000]


def table(spark, texts, partitions=3):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(partitions)


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Originals, near copies of them at many distances, and texts that share a long passage."""
    rng = random.Random(3)
    texts = []
    passage = prose(rng, 60)
    for _ in range(25):
        words = prose(rng, rng.choice([3, 8, 60, 200]))
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
            texts.append(" ".join(copy).upper() if edits == 0 else " ".join(copy))
        texts.append(" ".join(passage + prose(rng, 100)))
    base = prose(rng, 120)  # one large group of near copies, few of them close to each other
    for _ in range(80):
        copy = list(base)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(len(copy))] = f"y{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    return texts + ODD


def groups(items, similar):
    """Smallest index linked to each item, directly or through others."""
    head = list(range(len(items)))

    def find(i):
        while head[i] != i:
            i = head[i]
        return i
    for i in range(len(items)):
        for j in range(i):
            if similar(items[i], items[j]):
                a, b = find(i), find(j)
                head[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(items))]


def overlap(a, b):
    shared = sum((a & b).values())
    joint = a.total() + b.total() - shared
    return shared >= 0.8 * joint


def word_shingles(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\W_]+", text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_equal_brute_force(spark, corpus):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, corpus)).collect()}
    expected = groups([word_shingles(t) for t in corpus], overlap)
    assert [found[i].group_id for i in range(len(corpus))] == expected
    assert all(r.kept == (i == r.group_id) for i, r in found.items())


def test_exact_duplicates_equal_brute_force(spark, corpus):
    def plain(text):
        return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    last, size = {plain(t): i for i, t in enumerate(corpus)}, Counter(map(plain, corpus))
    for block in (16, exact_dedup.BLOCK_BYTES):
        rows = exact_dedup.exact_duplicates(table(spark, corpus), block).collect()
        assert len(rows) == len(corpus)
        for r in rows:
            key = plain(corpus[r.doc_id])
            assert (r.keep_id, r.group_size, r.kept) == (last[key], size[key], r.doc_id == last[key])


def test_lines_keep_one_of_each_group(spark):
    rng = random.Random(5)
    lines = []
    for _ in range(40):
        words = prose(rng, rng.choice([2, 12, 60]))
        changed = list(words)
        changed[-1] = "other"
        lines += [" ".join(words), " ".join(changed), " ".join(words)]
    lines += ["", " ", "x", "x", "ab"]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)] + [None, ""]

    def shingles(line):
        data = line.encode()
        return {data[i:i + 6] for i in range(max(1, len(data) - 5))}
    flat = [(i, n, line) for i, t in enumerate(texts) if t is not None for n, line in enumerate(t.split("\n"))]
    expected = groups([shingles(line) if line.strip() else None for _, _, line in flat],
                      lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b))
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no, r.kept)
             for r in line_dedup.line_classes(table(spark, texts)).collect()}
    assert len(found) == len(flat)
    for at, (doc, line, _) in enumerate(flat):
        assert found[doc, line] == (*flat[expected[at]][:2], expected[at] == at)
    cleaned = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    kept = {i: [line for at, (d, _, line) in enumerate(flat) if d == i and expected[at] == at] for i in range(len(texts))}
    assert cleaned[len(texts) - 2].text is None and cleaned[0].row_id == "x"
    assert all(cleaned[i].text == "\n".join(kept[i]) for i, t in enumerate(texts) if t is not None)


def test_lines_need_no_python_on_executors(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("line classes are built-in expressions only")
    documents = table(spark, ["\n".join(f"the same line of some length but for its end {i}" for i in range(n, n + 5)) for n in range(0, 20, 5)])
    monkeypatch.setattr(type(documents), "mapInPandas", refuse)
    found = line_dedup.line_classes(documents).collect()
    assert len(found) == 20 and {(r.keep_doc_id, r.keep_line_no) for r in found} == {(0, 0)}


def test_lines_near_the_limit_share_a_key(spark):
    rng = random.Random(14)
    letters = "abcdefghijklmnopqrstuvwxyz "
    pairs = []
    while len(pairs) < 4000:
        line = "".join(rng.choices(letters, k=300))
        other = list(line)
        for at in rng.sample(range(300), 6):
            other[at] = "#"
        a, b = ({x[i:i + 6] for i in range(295)} for x in (line, "".join(other)))
        if 0.8 <= len(a & b) / len(a | b) < 0.82:
            pairs.append((line, "".join(other)))
    rows = [(2 * i + k, bytearray(x.encode())) for i, p in enumerate(pairs) for k, x in enumerate(p)]
    signed = line_dedup.signatures(spark.createDataFrame(rows, "id long, line binary").repartition(4))
    keys = {r.id: set(r["keys"]) for r in signed.select("id", "keys").collect()}
    assert sum(not keys[2 * i] & keys[2 * i + 1] for i in range(len(pairs))) <= 0.005 * len(pairs)


def test_repeated_rows_and_empty_tables(spark):
    twice = table(spark, ["a b c d e f", "z"]).unionByName(table(spark, ["a b c d e f", "z"]))
    for found in (near_dedup.near_duplicates(twice), exact_dedup.exact_duplicates(twice), line_dedup.line_classes(twice)):
        assert found.count() == 4 and found.where("kept").count() == 2
    assert near_dedup.drop_near_duplicates(twice).count() == 2
    none = table(spark, ["a"]).where("doc_id < 0")
    for run in (near_dedup.near_duplicates, near_dedup.drop_near_duplicates, exact_dedup.exact_duplicates,
                line_dedup.line_classes, line_dedup.drop_repeated_lines):
        assert run(none).count() == 0


def test_lines_of_white_space_stay(spark):
    text = "one line of text\r\n\r\nanother line here\r\n\r\n\t\n\t\n  \n  \none line of text\r"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    kept = line_dedup.drop_repeated_lines(table).first()["text"]
    assert kept == text.removesuffix("\none line of text\r")


def test_equal_lines_share_a_signature_row(spark):
    short, long, same = "a short line", " ".join(f"w{i * i}" for i in range(90)), "tick " * 80  # made up for the test
    rows = [(i, k, bytearray(x.encode())) for i, (k, x) in enumerate([(0, short), (1, long), (0, short), (2, same), (1, long), (0, short)])]
    found = line_dedup.signatures(spark.createDataFrame(rows, "id long, kind int, line binary").repartition(3), "kind")
    assert sorted((r.kind, r.id, r.copies) for r in found.collect()) == [(0, 0, 3), (1, 1, 2), (2, 3, 1)]
    alone = {r.id: r for r in line_dedup.signatures(spark.createDataFrame(rows, "id long, kind int, line binary")).collect()}
    assert all((alone[r.id]["keys"], alone[r.id].sketch) == (r["keys"], r.sketch) for r in found.collect())
