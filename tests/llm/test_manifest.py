"""The Merkle tree against a plain recursive one, on small made-up records."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from logtide.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, per leaf, the levels of its proof as (before, after)."""
    proofs, spans, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        next_nodes, next_spans = [], []
        for a in range(0, len(nodes), 3):
            run = nodes[a:a + 3]
            for k in range(len(run)):
                for leaf in spans[a + k]:
                    proofs[leaf].append((run[:k], run[k + 1:]))
            next_nodes.append(digest(*run))
            next_spans.append(sum(spans[a:a + 3], []))
        nodes, spans = next_nodes, next_spans
    return nodes[0], proofs


def expected(rows):
    """What the query returns, for ``doc_id, text, lang, source, n_chars``."""
    def leaf(doc_id, text, lang, source, n_chars):
        fields = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)]
        return digest(*fields)

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources]
    parts = [tree([leaf(*r) for r in g]) for g in groups]
    root, above = tree([p[0] for p in parts])
    result = {}
    for g, (subroot, proofs), upper in zip(groups, parts, above):
        for r, proof in zip(g, proofs):
            altered = zlib.crc32(str(r[0]).encode()) % 2 == 0
            node = leaf(r[0], r[1].replace("\n", "") if altered and r[1] else r[1], *r[2:])
            for before, after in proof + upper:
                node = digest(*before, node, *after)
            siblings = [s for before, after in proof + upper for s in before + after]
            result[r[0]] = (leaf(*r), subroot, root, digest(*siblings), node, node == root)
    return result


def rows(sizes):
    made = [(100 * k + i, f"line {i}\nof {s}" if i % 7 else None, None if i % 5 == 0 else "en", s, i)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return made + [(9_999_999_999_999_999, "", "é", "b", None)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 30, None: 10, "é": 1, "Z": 3, "b": 28, "": 2}, {"b": 5}])
def test_every_proof_equals_a_plain_tree(spark, work_dir, sizes):
    table = rows(sizes)
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{work_dir}/documents.parquet")
    found = queries.proved_records(spark, work_dir).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(table) and len(found) == len(table)


def test_proofs_do_not_depend_on_the_size_of_blocks(spark):
    leaves = spark.createDataFrame([(i, s, digest(s, str(i))) for s in "abcde" for i in range(30)],
                                   "doc_id long, source string, leaf string")

    def proofs(levels):
        proved, root = manifest.prove_records(leaves, levels)
        return root, sorted(map(tuple, proved.collect()))

    assert proofs(1) == proofs(6)


def test_no_records_and_repeated_records(spark):
    schema = "doc_id long, source string, leaf string, place_name string"
    none, root = manifest.prove_records(spark.createDataFrame([], schema))
    assert none.count() == 0 and root is None
    twice = [(1, "a", digest("x"), "p"), (1, "a", digest("x"), "p"), (None, "a", digest("y"), None)]
    proved, root = manifest.prove_records(spark.createDataFrame(twice, schema))
    assert proved.count() == 3 and proved.columns == ["doc_id", "source", "leaf", "place_name", "subroot", "proof"]
    assert root == digest(digest("y"), digest("x"), digest("x"))
