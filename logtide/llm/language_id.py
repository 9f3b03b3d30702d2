"""Identify languages with character models smoothed by interpolated Kneser-Ney.

For each language the probability of a character after the three before it is
estimated from n-gram counts; every order gives part of its mass, by absolute
discounting, to the next lower one, which counts in how many contexts an n-gram
occurs instead of how often. The tables of all languages are merged: one sorted
array of n-gram hashes, with a column of log probabilities per language. A text's
language is the one with the lowest cross-entropy per character; a text that
even this model predicts far worse than it predicts texts of its own language
is rejected.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shingles import mix
from logtide.llm.work import small_batches

ORDER = 4
SAMPLE_CHARACTERS = 6_000_000
# Longest piece of a text in the sample, and how many pieces a language's share has room for at least.
PIECE_CHARACTERS, LEAST_PIECES = 10_000, 50
UNKNOWN = "und"
_INDEX_BITS = 20
_CHUNK = 1 << 20


@functools.cache
def _symbols() -> np.ndarray:
    """Lower-cased code of every letter of the basic plane, 0 for everything else."""
    chars = [chr(c) for c in range(1 << 16)]
    return np.array([ord(c.lower()[0]) & 0xFFFF if c.isalpha() else 0 for c in chars], np.uint64)


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``symbols, ends``: each text's lower-cased letters with one 0 between words, before the first and after the last."""
    parts = ["\n" + (t or "") + "\n" for t in texts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = _symbols()[np.minimum(codes, 0xFFFF)]
    if len(rare := np.flatnonzero(codes > 0xFFFF)):  # letters beyond the basic plane share one code
        symbols[rare] = [0xFFFE if chr(c).isalpha() else 0 for c in codes[rare]]
    first = np.zeros(len(codes), bool)
    ends = np.cumsum([len(p) for p in parts])
    first[ends[:-1]] = True
    keep = (symbols != 0) | first
    keep[0] = True
    keep[1:] |= symbols[:-1] != 0
    return symbols[keep], np.cumsum(keep)[ends - 1]


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` symbols up to each position, packed into 16 bits each; positions before the start count as 0."""
    packed = symbols.copy()
    for back in range(1, order):
        packed[back:] |= symbols[:-back] << np.uint64(16 * back)
    return packed


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class _Kneser:
    """Interpolated Kneser-Ney estimates of one language."""

    def __init__(self, symbols: np.ndarray):
        grams, counts = np.unique(_grams(symbols, ORDER), return_counts=True)
        self.levels = []
        for order in range(ORDER, 0, -1):
            once, twice = np.sum(counts == 1), np.sum(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, start = np.unique(grams >> np.uint64(16), return_index=True)
            sums, kinds = np.add.reduceat(counts, start), np.diff(np.append(start, len(grams)))
            self.levels.append((order, grams, counts, discount, contexts, sums, discount * kinds / sums))
            # The next order counts different characters before each shorter n-gram.
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)

    def rest(self, order: int, contexts: np.ndarray) -> np.ndarray:
        """The mass that each context leaves to the lower order; all of it for a new context."""
        _, _, _, _, known, _, mass = self.levels[ORDER - order]
        at = _find(known, contexts)
        return np.where(at >= 0, mass[at], 1.0)

    def chance(self, order: int, wanted: np.ndarray) -> np.ndarray:
        if not order:
            return np.full(len(wanted), 1 / (1 << 10))  # spread evenly over an alphabet of a thousand
        _, grams, counts, discount, known, sums, mass = self.levels[ORDER - order]
        lower = self.chance(order - 1, wanted & np.uint64((1 << 16 * (order - 1)) - 1))
        at, context = _find(grams, wanted), _find(known, wanted >> np.uint64(16))
        own = np.where(at >= 0, counts[at] - discount, 0.0) / sums[context]
        return np.where(context >= 0, own + mass[context] * lower, lower)


class _Table:
    """A sorted array of hashes with a row of values each, entered through the hashes' leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values = np.concatenate((values[order], values[:1])).astype(np.float32)
        self.first = np.searchsorted(self.hashes, np.arange(1 << _INDEX_BITS, dtype=np.uint64)
                                     << np.uint64(64 - _INDEX_BITS)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and which keys are there."""
        hashes = mix(keys)
        at = self.first[hashes >> np.uint64(64 - _INDEX_BITS)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return at, self.hashes[at] == hashes


@dataclass
class LanguageModel:
    """Merged tables of all languages, and how well each model predicts texts of its own language."""
    languages: list[str]
    grams: list[_Table]
    rests: list[_Table]
    typical: np.ndarray
    spread: np.ndarray
    limit: float = np.inf

    def score(self, symbols: np.ndarray) -> np.ndarray:
        """Log2 probability of each symbol in each language."""
        grams = _grams(symbols, ORDER)
        at, known = self.grams[0].find(grams)
        scores = self.grams[0].values[at]
        missing = np.flatnonzero(~known)
        scores[missing] = self._lower(ORDER - 1, grams[missing])
        return scores

    def _lower(self, order: int, grams: np.ndarray) -> np.ndarray:
        """Scores of n-grams that no language has seen in a higher order: what is left for them, times the lower order."""
        context, there = self.rests[ORDER - order - 1].find((grams >> np.uint64(16)) & np.uint64((1 << 16 * order) - 1))
        scores = np.where(there[:, None], self.rests[ORDER - order - 1].values[context], np.float32(0))
        if not order:
            return scores + np.float32(-10)
        short = grams & np.uint64((1 << 16 * order) - 1)
        at, known = self.grams[ORDER - order].find(short)
        missing = np.flatnonzero(~known)
        own = self.grams[ORDER - order].values[at]
        own[missing] = self._lower(order - 1, short[missing])
        return scores + own

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol (a row per text, a column per language), and the number of letters."""
        symbols, ends = letters(texts)
        starts = np.concatenate(([0], ends[:-1]))
        totals, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        owner = np.repeat(np.arange(len(texts)), ends - starts)
        for low in range(0, len(symbols), _CHUNK):
            high, lead = min(len(symbols), low + _CHUNK), min(low, ORDER)
            scores = self.score(symbols[low - lead:high])[lead:]
            first = np.flatnonzero(np.concatenate(([True], owner[low + 1:high] != owner[low:high - 1])))
            texts_here = owner[low:high][first]
            totals[texts_here] -= np.add.reduceat(scores, first, axis=0, dtype=np.float64)
            counts[texts_here] += np.add.reduceat((symbols[low:high] != 0).astype(np.int64), first)
        return totals / np.maximum(ends - starts, 1)[:, None], counts

    def excess(self, entropy: np.ndarray, language: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How far a text's cross-entropy lies above what is usual, in units that allow short texts more."""
        return (entropy - self.typical[language]) / (self.spread[language] * (1 + 30 / np.maximum(count, 1)))


def train(samples: list[tuple[str, str]], reject_share: float = 1e-3) -> LanguageModel | None:
    """Fit the models to pairs of language and text; one text in five only calibrates the rejection."""
    texts: dict[str, list[str]] = {}
    held: list[tuple[str, str]] = []
    for i, (language, text) in enumerate(samples):
        if i % 5 == 4 and language in texts:
            held.append((language, text))
        else:
            texts.setdefault(language, []).append(text)
    models = {k: _Kneser(letters(v)[0]) for k, v in sorted(texts.items()) if any(map(str.isalpha, "".join(v)))}
    if not models:
        return None
    grams, rests = [], []
    for order in range(ORDER, 0, -1):
        keys = functools.reduce(np.union1d, (m.levels[ORDER - order][1] for m in models.values()))
        contexts = functools.reduce(np.union1d, (m.levels[ORDER - order][4] for m in models.values()))
        grams.append(_Table(keys, np.log2(np.stack([m.chance(order, keys) for m in models.values()], 1))))
        rests.append(_Table(contexts, np.log2(np.stack([m.rest(order, contexts) for m in models.values()], 1))))
    n = len(models)
    model = LanguageModel(list(models), grams, rests, np.zeros(n), np.ones(n))
    known = {k: i for i, k in enumerate(models)}
    held = [(known[k], t) for k, t in held if k in known] or [(known[k], t) for k, t in samples if k in known]
    entropy, count = model.entropies([t for _, t in held])
    own = np.array([k for k, _ in held])
    entropy = entropy[np.arange(len(own)), own]
    for k in range(n):
        seen = entropy[(own == k) & (count >= 30)]
        if len(seen):
            model.typical[k] = np.median(seen)
            model.spread[k] = max(0.05, np.subtract(*np.percentile(seen, [84, 50])))
        else:
            model.typical[k], model.spread[k] = np.median(entropy), 1.0
    # Texts beyond the rarest of the calibration set by half are foreign to every language.
    model.limit = 1.5 * max(3.0, float(np.quantile(model.excess(entropy, own, count), 1 - reject_share)))
    return model


def training_sample(labelled: DataFrame, characters: int = SAMPLE_CHARACTERS) -> list[tuple[str, str]]:
    """Texts of every language, about ``characters`` in all, chosen by hash and gathered on the driver.

    Each language gets the same share, or all it has if that is less. Long texts are cut
    into pieces, each chosen by itself, so that a language of a few long texts is learned too.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["size"] for r in labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("size")).collect()}
    if not sizes:
        return []
    share = characters / len(sizes)
    piece = max(1, min(PIECE_CHARACTERS, int(share / LEAST_PIECES)))
    rates = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, share / max(n, 1)))])
    # Places are chosen before any text is cut, so that a long text is not copied for each of its pieces.
    chosen = labelled.withColumn("rate", rates[F.col("lang")]).select("doc_id", "lang", F.explode(F.expr(f"""transform(
        filter(sequence(0, greatest(length(text) - 1, 0), {piece}), at -> pmod(xxhash64(doc_id, at), {1 << 40}) < rate * {1 << 40}),
        at -> struct(at, substring(text, at + 1, {piece}) as text))""")).alias("piece")).select("doc_id", "lang", "piece.*")
    return [(r["lang"], r["text"]) for r in sorted(chosen.collect(), key=lambda r: (str(r["doc_id"]), r["at"]))]


def language_of(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """A struct ``lang, score, rejected`` for a column of whole texts.

    ``lang`` is the language that predicts the text best, ``und`` for a null text, a
    text without letters, or if there is no model; ``score`` (0 to 1) weighs it against
    the others. ``rejected`` marks ``und`` and texts that resemble no known language.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("lang string, score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        fitted, n = shared.value, len(texts)
        if fitted is None or not n:
            return pd.DataFrame({"lang": [UNKNOWN] * n, "score": [0.0] * n, "rejected": [True] * n})
        entropy, count = fitted.entropies(texts.tolist())
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(n), best]
        # Evidence grows with length, but neighbouring characters are not independent.
        odds = np.exp2(-(entropy - least[:, None]) * np.minimum(count, 100)[:, None])
        foreign = fitted.excess(least, best, count) > fitted.limit
        return pd.DataFrame({"lang": np.where(count > 0, np.array(fitted.languages, object)[best], UNKNOWN),
                             "score": np.where(count > 0, 1 / odds.sum(axis=1), 0.0), "rejected": foreign | (count == 0)})

    return judge(text)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang, score, rejected`` of every document (``doc_id``, ``text``), as ``language_of`` gives them.

    Repeated rows are each judged; an empty table gives an empty result; other columns are ignored.
    """
    judged = language_of(F.col("text"), model, documents.sparkSession)
    return documents.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")


def drop_foreign_texts(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents, with all columns, that are not rejected."""
    judged = language_of(F.col("text"), model, documents.sparkSession)
    return documents.where(~judged["rejected"])
