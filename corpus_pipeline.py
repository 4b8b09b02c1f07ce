"""Prepares a corpus for training: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, folder of the tables) and works on all that the
stage before it kept.  ``run`` applies them in order and stores each result, so
that a later failure doesn't repeat earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import bpe, language_id, line_quality, near_join, packing, substring_dedup
from tablero.session import output_root

# Least share of a document's main language.
MAIN_LANGUAGE = 0.5


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text of each document, with its other columns in one, so that a stage's own columns can't replace them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def _whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents left, with the columns that they had."""
    return found.select(*(c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those without a main language."""
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(_apart(docs), model)
    return _whole(found.where(F.col("score") >= MAIN_LANGUAGE), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = line_quality.train(docs, labels)
    return _whole(line_quality.judge(_apart(docs), model).where("kept"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, with the smallest id, of each class of near duplicates."""
    return near_join.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without a word go."""
    left = _whole(substring_dedup.drop_repeats(_apart(docs)).where("n_words > n_removed"), docs)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    target = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.mode("errorifexists").parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
