"""Align the tokens of two tokenizers on every text, and count how often two ids meet.

Tokens are compared by the bytes that they cover. Where tokens of both end at the same
byte, the text is cut into groups; two tokens are linked if their bytes overlap. How often
two ids are linked in all texts tells how well they correspond.

Counting: every task notes the different pairs of its texts, and a minimal perfect hash function
gives each of all different pairs a number of its own. Every task then counts its links in a dense
vector indexed by these numbers, and the vectors are summed up in a tree. In a second
pass over the aligned texts, each link's count is looked up; stored pairs tell whether a link is
one of those that the vector counts. All pairs of some B ids form a slice, and slices are
handled one by one, so that a vector always fits a task, however many pairs there are.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.shingles import mix
from logtide.llm.tokens import encoder, token_bytes
from logtide.llm.work import materialize, small_batches

# Pairs of one slice, about: a task's vector has so many counts of eight bytes.
SLICE = 1 << 22
# A vector travels in segments, of which each task of a sum adds up to FAN_IN.
SEGMENT = 1 << 15
FAN_IN = 32
_B_BITS = np.uint64(32)


# --- A minimal perfect hash function ---------------------------------------------------------


@dataclass
class PairNumbers:
    """Numbers from 0 for a set of pairs: levels of bits, where a pair owns the first bit that no other pair wants."""
    words: list[np.ndarray]
    before: list[np.ndarray]
    pairs: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray) -> PairNumbers:
        left, words, before, placed, total = pairs, [], [], [], 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = _place(left, len(words), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            counts = np.bitwise_count(words[-1]).astype(np.int64)
            before.append(total + np.cumsum(counts) - counts)
            own = alone[at]
            placed.append(left[own][np.argsort(at[own])])
            total, left = total + len(placed[-1]), left[~own]
        return cls(words, before, np.concatenate(placed) if placed else pairs)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, or -1 if it is not in the set."""
        number, left = np.full(len(pairs), -1, np.int64), np.arange(len(pairs))
        if not len(self.pairs):
            return number
        for level, (words, before) in enumerate(zip(self.words, self.before)):
            at = _place(pairs[left], level, 64 * len(words))
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) != 0
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            number[left[own]] = (before[at >> 6] + below)[own]
            left = left[~own]
        # A pair from outside may find somebody's bit.
        number[self.pairs[number] != pairs] = -1
        return number


def _place(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
    other = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))  # each level places pairs anew
    return (mix(pairs + other) % np.uint64(size)).astype(np.int64)


# --- Encoding and alignment --------------------------------------------------------------------


@functools.cache
def _pieces(path: str):
    """A sentencepiece model, and the bytes of its pieces by id."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


@functools.cache
def _tokens(path: str) -> list[bytes]:
    """The bytes of a byte-level vocabulary's tokens by id."""
    known = token_bytes(path)
    tokens = [b""] * (max(known.values()) + 1)
    for token, i in known.items():
        tokens[i] = token
    return tokens


@functools.cache
def _lengths(path: str) -> np.ndarray:
    tokens = _pieces(path)[1] if path.endswith(".model") else _tokens(path)
    return np.array([len(t) for t in tokens])


def _encode(a_path: str, b_path: str):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a_tokens, (b_model, b_tokens) = _tokens(a_path), _pieces(b_path)
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            a_ids = encoder(a_path, plain=True).ids([f" {t}" for t in texts])
            made = []
            for text, a, b in zip(texts, a_ids, b_model.encode(texts, num_threads=1)):
                whole = f" {text}".encode()
                same = text and b"".join([b_tokens[i] for i in b]) == whole and b"".join([a_tokens[i] for i in a.tolist()]) == whole
                made.append((a.astype("<u2").tobytes(), np.array(b, "<u2").tobytes()) if same else (b"", b""))
            yield pd.DataFrame({"row_id": rows["row_id"], "doc_id": rows["doc_id"],
                                "a": [m[0] for m in made], "b": [m[1] for m in made]})
    return encode


@dataclass
class Aligned:
    """The tokens of many texts end to end, and the links between them."""
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_text: np.ndarray  # of each token, the text
    b_text: np.ndarray
    links: np.ndarray  # the pair of ids of each link
    link_text: np.ndarray


def _align(rows: pd.DataFrame, a_path: str, b_path: str) -> Aligned:
    sides = []
    for ids, path in ((rows["a"], a_path), (rows["b"], b_path)):
        tokens = np.frombuffer(b"".join(ids), "<u2").astype(np.int64)
        text = np.repeat(np.arange(len(rows)), [len(x) // 2 for x in ids])
        sides.append((tokens, np.cumsum(_lengths(path)[tokens]), text))
    (a, a_ends, a_text), (b, b_ends, b_text) = sides
    # Every stretch between two neighbouring ends lies in one token of each side, and every link has one such stretch.
    ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")  # two sorted runs, which this merges
    ends = ends[np.diff(ends, prepend=0) > 0]
    in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    return Aligned(a, b, a_ends, b_ends, a_text, b_text, a[in_a].astype(np.uint64) << _B_BITS | b[in_b].astype(np.uint64), a_text[in_a])


def _describe(x: Aligned, texts: int) -> pd.DataFrame:
    """Per text: tokens, groups, links, and the digest of its groups."""
    a_last, b_last = np.isin(x.a_ends, x.b_ends, assume_unique=True), np.isin(x.b_ends, x.a_ends, assume_unique=True)
    # Groups are written as their A ids, then their B ids; a token's place follows from the groups before it.
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_before, b_before = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
    written = np.empty(len(x.a) + len(x.b), object)
    names = _names()
    written[np.arange(len(x.a)) + b_before[a_group]] = names[np.where(a_last, 1, 0), x.a]
    written[np.arange(len(x.b)) + a_before[b_group + 1] if len(x.b) else []] = names[np.where(b_last, 2, 0), x.b]
    n_a, n_b = np.bincount(x.a_text, minlength=texts), np.bincount(x.b_text, minlength=texts)
    stops = np.cumsum(n_a + n_b).tolist()
    digests = ["" if a == b else hashlib.sha256("".join(written[a:b])[:-1].encode()).hexdigest()
               for a, b in zip([0, *stops], stops)]
    return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(x.a_text[a_last], minlength=texts),
                         "n_links": np.bincount(x.link_text, minlength=texts), "groups_sha256": digests})


@functools.cache
def _names() -> np.ndarray:
    """Each id with what follows it: a comma inside a side, a bar after the A side, a semicolon after a group."""
    return np.array([[f"{i}{mark}" for i in range(1 << 16)] for mark in ",|;"], object)


# --- Counting -------------------------------------------------------------------------------------


def _different_pairs(a_path: str, b_path: str, most: int = 1 << 22):
    """The different pairs of a task's texts; what was gathered is passed on whenever it gets too large."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, new, size = np.zeros(0, np.uint64), [], 0
        for rows in batches:
            new.append(np.unique(_align(rows, a_path, b_path).links))
            size += len(new[-1])
            if size > most // 4:
                known, new, size = np.unique(np.concatenate([known, *new])), [], 0
            if len(known) > most:
                yield pd.DataFrame({"pair": known.view(np.int64)})
                known = known[:0]
        yield pd.DataFrame({"pair": np.unique(np.concatenate([known, *new])).view(np.int64)})
    return pairs


def _count(numbers, a_path: str, b_path: str):
    """A task's vector, in segments."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = numbers.value
        total = np.zeros(-(-len(known.pairs) // SEGMENT) * SEGMENT, np.int64)
        for rows in batches:
            at = known.find(_align(rows, a_path, b_path).links)
            total += np.bincount(at[at >= 0], minlength=len(total))
        total = total.reshape(-1, SEGMENT)
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"segment": used, "part": TaskContext.get().partitionId(), "counts": [_pack(x) for x in total[used]]})
    return count


def _pack(counts: np.ndarray) -> bytes:
    """A segment in as few bytes a count as its largest one needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _unpack(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(counts) // SEGMENT}").astype(np.int64)


def _add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([_unpack(x) for x in rows["counts"]], axis=0)
    return pd.DataFrame({"segment": [key[0]], "part": [key[1]], "counts": [_pack(total)]})


def _tree_sum(vectors: DataFrame) -> DataFrame:
    """One row per segment: each round adds up to FAN_IN vectors, until there is one."""
    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.groupBy("segment", F.expr(f"cast(part div {FAN_IN} as int)").alias("part")).applyInPandas(_add, vectors.schema)
        vectors = materialize(vectors, "pairs-sums")
    return vectors


def _look_up(shared, a_path: str, b_path: str, describe: bool):
    """Per text, how many links have their B id's highest count, and the sum of their counts, over one slice of the pairs."""
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, counts, highest = shared.value
        for rows in batches:
            x, n = _align(rows, a_path, b_path), len(rows)
            at = numbers.find(x.links)
            text, b, count = x.link_text[at >= 0], _b_ids(x.links[at >= 0]), counts[at[at >= 0]]
            sums = np.append(0, np.cumsum(count))[np.searchsorted(text, np.arange(n + 1))]
            found = pd.DataFrame({"row_id": rows["row_id"], "n_best": np.bincount(text[count == highest[b]], minlength=n),
                                  "count_sum": np.diff(sums)})
            yield pd.concat([found, rows[["doc_id"]], _describe(x, n)], axis=1) if describe else found
    return look_up


def _b_ids(pairs: np.ndarray) -> np.ndarray:
    return (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _counted(encoded: DataFrame, pairs: DataFrame, a_path: str, b_path: str):
    """Broadcast one slice: the numbers of its pairs, their counts in all texts, and the highest count of each B id."""
    context = encoded.sparkSession.sparkContext
    numbers = PairNumbers.of(pairs.toPandas()["pair"].to_numpy(np.int64).view(np.uint64))
    shared = context.broadcast(numbers)
    vectors = materialize(encoded.select("a", "b").mapInPandas(
        _count(shared, a_path, b_path), "segment long, part int, counts binary"), "pairs-vectors")
    counts = np.zeros(-(-len(numbers.pairs) // SEGMENT) * SEGMENT, np.int64)
    for r in _tree_sum(vectors).toLocalIterator():
        counts[r["segment"] * SEGMENT:(r["segment"] + 1) * SEGMENT] = _unpack(r["counts"])
    shared.unpersist()
    highest = np.zeros(len(_lengths(b_path)), np.int64)
    np.maximum.at(highest, _b_ids(numbers.pairs), counts[:len(numbers.pairs)])
    return context.broadcast((numbers, counts, highest))


def align_tokens(documents: DataFrame, a_path: str, b_path: str, slice_pairs: int = SLICE) -> DataFrame:
    """Compare a byte-level BPE file (A) and a sentencepiece model (B) on ``doc_id, text``.

    Both encode the text with a space before it. Returns per document ``n_a, n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent of its B id, ties included),
    ``count_sum`` (of the counts of its links' pairs) and ``groups_sha256``, the digest of the groups
    as text, such as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a tokenizer
    doesn't give back unchanged, have no tokens: all numbers are 0 and the digest is empty.
    Repeated rows count again, other columns are ignored, and an empty table gives an
    empty result. Both vocabularies must have at most 65,536 ids. The driver holds
    the pairs of one slice at a time.
    """
    if max(len(_lengths(a_path)), len(_lengths(b_path))) > 1 << 16:
        raise ValueError("alignment stores ids in 16 bits")
    small_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType
    # Ids pass through pandas as text, which keeps nulls and large numbers as they are.
    encoded = materialize(documents.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("string"), "text").mapInPandas(
        _encode(a_path, b_path), "row_id long, doc_id string, a binary, b binary"), "pairs-encoded")
    pairs = materialize(encoded.select("a", "b").mapInPandas(_different_pairs(a_path, b_path), "pair long").distinct(),
                        "pairs-different")
    slices = max(1, -(-pairs.count() // slice_pairs))
    found = []
    for i in range(slices):
        own = pairs.where(F.pmod(F.xxhash64(F.expr("pair & 4294967295L")), F.lit(slices)) == i)
        shared = _counted(encoded, own, a_path, b_path)
        described = ", doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string" if i == 0 else ""
        found.append(materialize(encoded.mapInPandas(_look_up(shared, a_path, b_path, i == 0),
                                                     f"row_id long, n_best long, count_sum long{described}"), "pairs-found"))
        shared.unpersist()
    whole = found[0]
    if slices > 1:
        sums = functools.reduce(DataFrame.unionByName, [f.select("row_id", "n_best", "count_sum") for f in found]).groupBy(
            "row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        whole = whole.drop("n_best", "count_sum").join(sums, "row_id")
    return whole.select(F.col("doc_id").cast(kind), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
