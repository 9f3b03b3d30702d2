"""Remove repeated and nearly repeated lines across documents.

Lines are compared by the sets of their character shingles, taken from their UTF-8
form. Equal lines are merged first. Every other line gets a MinHash signature: each
register keeps the smallest shingle hash after flipping the register's own bits.
Bands of registers form keys, and lines of a Jaccard similarity of 0.8 share at least
one key with high probability. Lines that share a key are compared exactly, and of every
connected group of similar lines one occurrence stays. Everything runs as built-in
expressions; shingles are exploded into rows, so that hashing them is compiled code.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.links import LANES, similar_groups
from logtide.llm.work import finish, materialize, small

SHINGLE = 6
SIMILARITY = 0.8
# Of the pairs with a similarity of 0.8, 0.2% share no key.
BANDS, ROWS = 12, 4
# Lines of a similarity of 0.8 differ in 9 of 48 registers on average; 9 more are over three standard deviations.
MOST_DIFFERENT = 18
# In lines up to this many bytes every register sees every shingle.
SHORT = 160


def _places(line: str) -> str:
    """SQL: first byte (from 1) of every shingle of a binary column; a shorter line is one shingle."""
    return f"sequence(1, greatest(octet_length({line}) - {SHINGLE - 1}, 1))"


def signatures(lines: DataFrame, *same: str) -> DataFrame:
    """``id, keys, sketch`` for ``id`` and binary ``line``: a key per band, and 4 bits of each register.

    With columns ``same``, which tell different lines apart, equal lines share a row: it has these columns too,
    the smallest ``id``, and the number of ``copies``.
    """
    registers = BANDS * ROWS
    hashed = lines.select("id", *same, "line", F.explode(F.expr(_places("line"))).alias("at")).select(
        "id", *same, "at", (F.octet_length("line") > SHORT).alias("long"), F.expr(f"hash(substring(line, at, {SHINGLE}))").alias("h"))
    # Flipping the leading bits differently makes each register prefer other hashes: first those that begin with its
    # number. A long line has such hashes for nearly every register, so a register need not see the others.
    flips = [(r << 26 | (r * 0x9E3779B1 & 0x3FFFFFF)) - (1 << 31) for r in range(registers)]
    binned = hashed.withColumn("bin", F.expr("if(long, shiftrightunsigned(h, 26), -1)"))
    least = binned.groupBy(*(same or ["id"])).agg(
        F.min("id").alias("least_id"), F.expr("count(*) filter (where at = 1)").alias("copies"), F.min("h").alias("any"),
        *[F.expr(f"min(h ^ {flip}) filter (where bin = {r} or bin < 0)").alias(f"own{r}") for r, flip in enumerate(flips)])

    def register(r: int) -> Column:
        """The register's own hash, or one from the registers next to it."""
        near = [F.col(f"own{r ^ k}").bitwiseXOR(F.lit(flips[r ^ k] ^ flips[r])) for k in (1, 2, 3)]
        return F.coalesce(f"own{r}", *near, F.col("any").bitwiseXOR(F.lit(flips[r]))).alias(f"r{r}")

    least = least.select(*same, F.col("least_id").alias("id"), "copies", *map(register, range(registers)))

    def lanes(start: int) -> Column:
        bits = [F.shiftleft(F.col(f"r{r}").bitwiseAND(F.lit(15)).cast("long"), 4 * (r - start)) for r in range(start, start + LANES)]
        return functools.reduce(Column.bitwiseOR, bits)

    keys = [F.xxhash64(F.lit(b), *[f"r{b * ROWS + k}" for k in range(ROWS)]) for b in range(BANDS)]
    return least.select(*same, "id", "copies", F.array(*keys).alias("keys"), F.array(*[lanes(s) for s in range(0, registers, LANES)]).alias("sketch"))


def _groups(lines: DataFrame, signed: DataFrame) -> DataFrame:
    """``id, group`` of the lines in ``signed`` that resemble another one; the stored ``lines`` hold ``id`` and binary ``line``."""
    def shingles(line: str) -> str:
        # The outer lambda variable holds the line's bytes; a column would be copied for every shingle.
        return f"""array_distinct(transform(array({line}), bytes -> transform({_places('bytes')},
            i -> xxhash64(substring(bytes, i, {SHINGLE}))))[0])"""

    def verify(pairs: DataFrame) -> DataFrame:
        ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "lines-ids")
        texts = materialize(lines.select("id", "line").join(small(ids), "id"), "lines-texts")
        both = (pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
                .select("a", "b", F.expr(shingles("x")).alias("x"), F.expr(shingles("y")).alias("y")))
        # Stored before the filter, which would otherwise be moved down and make the arrays again for each use.
        counted = materialize(both.selectExpr("a", "b", "size(x) + size(y) as total", "size(array_intersect(x, y)) as shared"),
                              "lines-overlaps")
        return counted.where(f"shared >= {SIMILARITY} * (total - shared)").select("a", "b")

    return similar_groups(signed.select("id", F.explode("keys").alias("key")), verify, signed.select("id", "sketch"),
                          BANDS * ROWS, MOST_DIFFERENT, python=False)


def _classes(numbered: DataFrame) -> DataFrame:
    """``row_id, doc_id, line_no, first, kept`` for every line of ``row_id, doc_id, text``; ``first`` is what stays."""
    split = numbered.select("row_id", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    filled = F.col("line").rlike(r"[^\s\p{Z}]")  # a carriage return or a tab does not fill a line
    placed = materialize(split.select(
        F.monotonically_increasing_id().alias("id"), "row_id", "doc_id", "line_no", F.when(filled, F.xxhash64("line")).alias("digest"),
        F.xxhash64(F.lit(1), "line").alias("more"), F.col("line").cast("binary").alias("line")), "lines-placed")
    signed = materialize(signatures(placed.where("digest is not null"), "digest", "more"), "lines-signed")
    groups = finish(lambda: _groups(placed, signed), "lines-groups")
    merged = (signed.select("id", "digest", "more", "copies").join(small(groups), "id", "left")
              .where("copies > 1 or `group` is not null"))
    merged = materialize(merged.select("digest", "more", F.coalesce("group", "id").alias("group")), "lines-merged")
    first = materialize(placed.join(small(merged), ["digest", "more"]).groupBy("group").agg(
        F.min(F.struct("doc_id", "line_no", "row_id")).alias("first")), "lines-first")
    stays = materialize(merged.join(small(first), "group").select("digest", "more", "first"), "lines-stay")
    return placed.join(small(stays), ["digest", "more"], "left").select(
        "row_id", "doc_id", "line_no", "first",
        F.expr("first is null or (first.row_id = row_id and first.line_no = line_no)").alias("kept"))


def line_classes(documents: DataFrame) -> DataFrame:
    """One row per line of each document's text (``doc_id``, ``text``, split at line feeds).

    Returns ``doc_id, line_no`` (from 0), ``keep_doc_id, keep_line_no`` (the line that
    stays for its group, the first in order of document and line) and ``kept``. Blank
    lines, which hold nothing but white space, always stay. A null text has no line, an empty one a single blank line.
    Repeated rows repeat their lines, so only one of them stays. An empty table
    gives an empty result; other columns are ignored.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    return _classes(numbered).select(
        "doc_id", "line_no", F.coalesce("first.doc_id", "doc_id").alias("keep_doc_id"),
        F.coalesce("first.line_no", "line_no").alias("keep_line_no"), "kept")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without the lines that do not stay."""
    numbered = materialize(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")),
                           "lines-documents")
    gone = (_classes(numbered.select("row_id", "document.doc_id", "document.text")).where("not kept")
            .groupBy("row_id").agg(F.collect_set("line_no").alias("gone")))
    text = F.expr("""if(gone is null, document.text, array_join(filter(split(document.text, '\\n'),
        (line, i) -> not array_contains(gone, i)), '\\n'))""")
    return numbered.join(gone, "row_id", "left").select(
        F.col("document").withField("text", text).alias("document")).select("document.*")
