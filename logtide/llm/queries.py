"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``embeddings`` and ``pages`` as Parquet datasets named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import alignment, exact_dedup, language_id, licenses, line_dedup, manifest, mixing, near_dedup, packing, secrets, token_files, url_filter, vector_index
from logtide.llm.tokens import default_tokenizer, tokenizer_file
from logtide.session import new_work_folder

# Example policy: block a top-level domain, with exceptions for one site and for one language.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL under the example policy."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays for its text, ignoring the case of A-Z."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def _spans(secrets_: Column) -> Column:
    return F.array_join(F.transform(secrets_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}")
              for k in secrets.KINDS[:3]]
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts,
                        F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document so that each source meets its target."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every line of every document, the line that stays for it and its near copies."""
    return line_dedup.line_classes(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near copies and whether it is the one that stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, and a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and give each document's place and checksum."""
    path = new_work_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(language_id.training_sample(documents.where(~held_out)))
    judged = language_id.identify_languages(documents, model)
    return judged.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = _table(spark, folder, "embeddings")
    return vector_index.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def proved_records(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the dataset's Merkle tree, and whether a copy of it with lost line feeds is found out."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    records = _table(spark, folder, "documents").select(
        "doc_id", "source", manifest.record_digest(*manifest.FIELDS).alias("leaf"),
        manifest.record_digest(*manifest.FIELDS[:-1], F.coalesce(altered, "text")).alias("received"))
    proved, root = manifest.prove_records(records)
    siblings = F.replace(F.array_join("proof", ""), F.lit(manifest.HERE), F.lit(""))
    checked = proved.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                            manifest.fold(F.col("received"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the plain license phrases in every document, and the labels of all license notices."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    start = F.col("phrases.start")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
                        licenses.labels(F.col("phrases")).alias("base_labels"),
                        licenses.labels(F.col("phrases"), F.col("notices")).alias("labels"),
                        licenses.score(F.col("notices")).alias("score"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return alignment.align_tokens(_table(spark, folder, "documents"), default_tokenizer(), tokenizer_file("piece_bpe_32k.model"))
