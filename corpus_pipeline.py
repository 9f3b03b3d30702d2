"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the
step before kept, and the folder of input tables; all but the last return
documents with the same columns.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from logtide.llm import language_id, line_dedup, mixing, near_dedup, packing
from logtide.llm.tokens import default_tokenizer
from logtide.llm.work import finish


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or in no language that the labelled documents teach."""
    return language_id.drop_foreign_texts(docs, language_id.train(language_id.training_sample(docs)))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of every line and its near copies; documents stay, with the lines left to them."""
    return line_dedup.drop_repeated_lines(docs)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source meets its target; one taken twice gives two rows."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", known_languages),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", unrepeated_documents),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each stage stored and read back by the next.

    A stage's work tables are removed once its result is stored.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = finish(functools.partial(stage, spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
