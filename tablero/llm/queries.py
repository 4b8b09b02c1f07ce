"""The corpus operators over a folder of tables, with their production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import bpe, hamming_index, language_id, line_quality, near_join, packing, sharding, source_divergence, substring_dedup, token_files, toxicity, url_reputation
from tablero.session import ensure_checkpoint_dir, output_root

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    coded = bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    back = bpe.decode(coded, path)
    return back.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line-level quality verdict on every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = line_quality.train(docs, read(spark, folder, "labels"))
    return line_quality.judge(docs, model).drop("text")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~held))
    return language_id.identify(docs.select("doc_id", "text", held.alias("held_out")), model).drop("text")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word passages of documents with a smaller id."""
    docs = substring_dedup.drop_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new token folder and read it back."""
    target = f"{output_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, folder, "documents"), bpe.tokenizer_file("word_bpe_49k.json"), target)
    return token_files.read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and links of every document among those with similar 5-word sets."""
    return near_join.near_duplicates(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return hamming_index.nearest(read(spark, folder, "embeddings"), 100)


def deal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of near-equal bytes."""
    dealt = sharding.assign_shards(read(spark, folder, "documents"), 16)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL; a page is bad if most of the words that it shows are boilerplate."""
    model = line_quality.train(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    pages = read(spark, folder, "pages")
    shown = line_quality.judge(pages.select("page_id", url_reputation.page_text(F.col("html")).alias("text")), model)
    bad = F.when(F.col("n_words") > 0, (F.col("content_share") < line_quality.CONTENT_SHARE).cast("int"))
    ensure_checkpoint_dir(spark)
    outcomes = shown.select("page_id", bad.alias("bad")).checkpoint()  # read once for each level of priors
    return url_reputation.filter_urls(pages, outcomes, URL_RULES)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.divergence(read(spark, folder, "documents"))


def judge_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train(docs, read(spark, folder, "labels").where(~held))
    return toxicity.score(docs.select("doc_id", held.alias("held_out"), "text"), model).drop("text")
