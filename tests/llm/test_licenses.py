"""License notices against plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re

from logtide.llm import licenses, queries

WORDS = ["cc", "by", "nc", "general", "public", "license", "all", "rights", "reserved", "apache", "mit", "Érable", "x-1", "CC\tBY", "the\n"]


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(text):
    """Start and label of every plain phrase."""
    all_words, found = words(text), []
    for phrase, label in {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}.items():
        parts = phrase.split(" ")
        found += [(i, label) for i in range(len(all_words)) if all_words[i:i + len(parts)] == parts]
    return found


def notices(text, rules):
    """The rules' matches, without those inside one of higher priority."""
    joined, found = f" {' '.join(words(text))} ", set()
    for r in rules:
        for m in re.finditer(f"(?<= )(?:{r.pattern})(?= )", joined):
            start = joined[:m.start()].count(" ") - 1
            found.add((start, start + m.group().count(" ") + 1, r.label, r.priority))
    return {m for m in found if not any(o[3] < m[3] and o[0] <= m[0] and o[1] >= m[1] for o in found)}


def texts():
    pick = random.Random(5)
    made = [" ".join(pick.choices(WORDS, k=pick.randrange(60))) for _ in range(150)]
    return made + [None, "", "...", "cc", "by cc by", "CC BY cc by", "All Rights Reserved", "lower" * 9000,
                   "Licensed under the Apache License, Version 2.0.", "all rights reserved " * 3000,
                   "This is licensed under the GNU General Public License, version 3. " * 40]


def test_scan_equals_plain_python(spark):
    table = list(enumerate(texts()))
    rules = licenses.default_rules()
    for r in licenses.scan_licenses(spark.createDataFrame(table, "doc_id long, text string")).collect():
        text = table[r.doc_id][1]
        assert r.n_words == len(words(text))
        assert sorted((p.start, p.label) for p in r.phrases) == sorted(places(text))
        assert {(n.start, n.end, n.label, n.priority) for n in r.notices} == notices(text, rules), text[:100]


def test_query_keeps_every_document(spark, work_dir):
    table = [(i, t, "x") for i, t in enumerate(texts())] + [(0, "cc by", "y")]
    spark.createDataFrame(table, "doc_id long, text string, labels string").write.parquet(f"{work_dir}/documents.parquet")
    rows = queries.license_notices(spark, work_dir).collect()
    assert len(rows) == len(table)
    found = {r.doc_id: r for r in rows if r.doc_id}
    for i, text, _ in table[1:-1]:
        base, r = places(text), found[i]
        starts = [s for s, _ in base]
        assert (r.n_base, r.first_word, r.last_word) == (len(base), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in base}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
    assert [r.labels for r in rows if r.doc_id == len(table) - 4] == ["apache-2.0"]


def test_no_rows(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_rule_names_words_that_its_matches_have():
    for r in licenses.default_rules():
        for word in r.keywords:
            assert re.search(rf"(?<![a-z0-9]){word}|{word}(?![a-z0-9])", r.pattern), r
