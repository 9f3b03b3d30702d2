"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, cloud access keys and
long hexadecimal strings. The rest is found by entropy: a window slides over
every long run of key characters, the counts of the characters inside it are
kept up to date as one enters and one leaves, and a stretch whose windows
reach the limit for its character class (hexadecimal, letters and digits, or with
symbols) is reported unless an allow list knows it as harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame

from logtide.llm.work import small_batches

ASSIGN = re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
PART = re.compile(r"[^/]{20,}")
WINDOW = 20
# Class of a window's characters, and the entropy in bits a character from which it counts as random.
CLASSES = ((re.compile(r"[0-9a-fA-F]*"), 3.0), (re.compile(r"[A-Za-z0-9]*"), 3.7), (re.compile(r".*"), 3.85))
# Harmless strings that look random: UUIDs, words joined by dashes or underscores, documentation placeholders, and
# file and URL paths. A path has a plain word between slashes, begins in a country's domain, or has dashes or
# underscores, which no base64 alphabet has together with slashes.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z]*([_=+-]+([A-Za-z]+|[0-9]{1,4}))*[_=+-]*",
           r".*(EXAMPLE|example|XXXX|xxxx).*",
           r"(?=.*/)((.*/)?[A-Z]?[a-z]{3,}[0-9]?(/.*)?|[a-z]{2}/.*|.*[_-].*)")
WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretch(string: str, width: int = WINDOW) -> tuple[int, int] | None:
    """First start and last end of the windows of ``string`` that are random for their class and mix letters and digits."""
    limit = next(bits for form, bits in CLASSES if form.fullmatch(string))
    counts: dict[str, int] = {}
    total, digits, letters, first, last = 0.0, 0, 0, None, 0
    for at, char in enumerate(string):
        n = counts[char] = counts.get(char, 0) + 1
        total += WEIGHT[n] - WEIGHT[n - 1]
        digits, letters = digits + char.isdigit(), letters + char.isalpha()
        if at >= width:
            old = string[at - width]
            n = counts[old] = counts[old] - 1
            total += WEIGHT[n] - WEIGHT[n + 1]
            digits, letters = digits - old.isdigit(), letters - old.isalpha()
        if at >= width - 1 and digits and letters and log2(width) - total / width >= limit:
            first, last = at - width + 1 if first is None else first, at + 1
    return None if first is None else (first, last)


def random_spans(string: str, first: int, allowed: re.Pattern, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Random stretches, clear of the ``known`` spans, of a string that starts at ``first``.

    The long parts between slashes are also judged alone, so that a path hides no key; overlapping stretches are joined.
    """
    parts = [(first, string)] + ([(first + m.start(), m.group()) for m in PART.finditer(string)] if "/" in string else [])
    spans: list[tuple[int, int]] = []
    for at, part in parts:
        if part.isalpha() or allowed.fullmatch(part) or (span := random_stretch(part)) is None:
            continue
        start, end = at + span[0], at + span[1]
        if any(a < end and start < b for a, b in known):
            continue
        if spans and start < spans[0][1] and spans[0][0] < end:
            spans[0] = min(start, spans[0][0]), max(end, spans[0][1])
        else:
            spans.append((start, end))
    return spans


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, in order; kinds by their place in KINDS, ends exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    for m in CANDIDATE.finditer(text):
        found += [(start, 3, end) for start, end in random_spans(m.group(), m.start(), allowed, known)]
    return sorted(found)


def scan_secrets(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id, secrets``: per document an array of ``kind, start, end`` in order of start, then kind.

    Positions are code points, ends exclusive. ``assign``, ``access`` and ``hex``
    are the known forms; ``entropy`` marks further random strings that overlap none
    of them and match no expression of ``allowed`` in full. Null and empty texts
    have none; repeated rows are each scanned; other columns are ignored.
    """
    small_batches(documents.sparkSession)
    expression = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = re.compile(expression)
        for rows in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t, known)] if t else []
                     for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "secrets": spans})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>")
