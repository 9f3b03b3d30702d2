"""Exact document deduplication by naming blocks with integers.

Texts are cut into fixed-size blocks. All different blocks are sorted and get
an integer name each; then adjacent pairs of names are named the same way, until
every document is left with a single integer. Two documents end up with the
same number of blocks and the same last name exactly when their texts are equal,
because every name stands for one content only.

Block contents are shuffled once, to be sorted and named. Documents find the
names of their blocks through SHA-256 digests, so copies never gather text in one
task; should two different blocks ever share a digest, the job stops with an
error instead of merging them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.url_filter import LOWER, UPPER
from logtide.llm.work import materialize

BLOCK_BYTES = 8192


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts of one byte per character take the fast built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _named(contents: DataFrame, by: list[str]) -> DataFrame:
    """An integer ``name`` for each row of different contents, in sorted order within each partition."""
    return contents.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def name_documents(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row_id, doc_id, text_sha256, n_blocks, name``: equal texts share ``n_blocks`` and ``name``."""
    body = ascii_lower(F.coalesce(F.col("text"), F.lit(""))).cast("binary")
    # The inner lambda variable holds the text's bytes, so they are made once per document.
    cut = F.expr(f"""flatten(transform(array(body), whole -> transform(
        sequence(0, greatest(octet_length(whole) - 1, 0) div {block_bytes}),
        i -> substring(whole, i * {block_bytes} + 1, {block_bytes}))))""")
    texts = documents.select("doc_id", body.alias("body"))
    docs = materialize(texts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.sha2("body", 256).alias("text_sha256"),
        F.transform(cut, lambda b: F.unhex(F.sha2(b, 256))).alias("digests")), "dedup-documents")

    blocks = texts.select(F.explode(cut).alias("block"))
    different = blocks.groupBy(F.sha2("block", 256).alias("digest"), "block").agg(F.count("*").alias("n"))
    names = materialize(_named(different, ["block"]).select(F.unhex("digest").alias("digest"), "name"), "dedup-names")
    one_each = names.groupBy("digest").agg(F.min("name").alias("name"), F.count("*").alias("contents")).select(
        "digest", F.when(F.col("contents") == 1, F.col("name")).otherwise(
            F.raise_error(F.lit("two different blocks share a digest")).cast("long")).alias("name"))
    one_each = materialize(one_each, "dedup-digests")

    placed = docs.select("row_id", F.size("digests").alias("n_blocks"), F.posexplode("digests").alias("at", "digest"))
    level = materialize(placed.join(one_each, "digest").select("row_id", "n_blocks", "at", "name"), "dedup-level")
    done = level.where("n_blocks = 1").select("row_id", "n_blocks", "name")
    level = level.where("n_blocks > 1")
    longest = docs.agg(F.max(F.size("digests"))).first()[0] or 1
    width = 1
    while width < longest:
        pairs = materialize(level.groupBy("row_id", "n_blocks", F.expr("at div 2").cast("int").alias("at")).agg(
            F.max(F.expr("if(at % 2 = 0, name, null)")).alias("first"),
            F.coalesce(F.max(F.expr("if(at % 2 = 1, name, null)")), F.lit(-1)).alias("second")), "dedup-pairs")
        named = materialize(_named(pairs.select("first", "second").distinct(), ["first", "second"]), "dedup-names")
        width *= 2
        level = materialize(pairs.join(named, ["first", "second"]).select("row_id", "n_blocks", "at", "name"),
                            "dedup-level")
        done = done.unionByName(level.where(F.col("n_blocks") <= width).select("row_id", "n_blocks", "name"))
        level = level.where(F.col("n_blocks") > width)
    return docs.select("row_id", "doc_id", "text_sha256").join(done, "row_id")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with the document that stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty,
    so null and empty texts are copies of each other. Of equal texts the row with
    the largest ``doc_id`` stays (one of them, if a ``doc_id`` repeats). Returns
    ``doc_id, keep_id, group_size, kept, text_sha256`` (of the lower-cased UTF-8
    text). An empty table gives an empty result; other columns are ignored.
    """
    named = materialize(name_documents(documents, block_bytes), "dedup-named")
    groups = materialize(named.groupBy("n_blocks", "name").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size")), "dedup-groups")
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"), "text_sha256")
