"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` stores each stage's result
and reads it back as the next one's input, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import identifiers, jobs, language, line_dedup, packing, simhash
from keelson.llm.tokens import ByteTokens
from keelson.session import new_output_folder
from keelson.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language is not recognised."""
    return language.keep_known_languages(docs, language.train(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes lines out of all documents but the first that holds them."""
    return line_dedup.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of each group of near copies."""
    return simhash.drop_near_copies(docs)


def masked_identifiers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal identifiers by their kind."""
    return identifiers.mask_identifiers(docs, identifiers.learn_patterns(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every piece, with its place in a training sequence."""
    tokens = ByteTokens(jobs.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, tokens, jobs.END_ID), ["doc_id", "piece"])


STAGES = [
    ("language", known_languages),
    ("line_dedup", unrepeated_lines),
    ("near_copies", one_of_each_group),
    ("identifiers", masked_identifiers),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        folder = new_output_folder(spark, name)
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
