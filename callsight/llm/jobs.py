"""Ready-made corpus jobs over a folder of Parquet tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm import (
    byte_bpe, fill_in_middle, filter_audit, near_duplicates, neighbours, packing, private_data, quality, substring_dedup,
    token_automaton, toxicity, url_filter,
)

# Sites and sections that a crawl may or may not use.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

# How boldly neighbour search skips parts of its trees; see the module for what it does.
RELAX = 1.2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule ledger of every document with the verdict of the latest policy."""
    rows = quality.apply_policy(quality.ledger(_table(spark, folder, "documents")))
    base = quality.policy_mask(["too_few_words", "repeated_passages"])
    return rows.selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           f"(failed_rules & {base}) != 0 AS base_failed", "kept", "failed_rules")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure accuracy."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), quality.GAP, " "))
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                                       F.sha2(kept, 256).alias("kept_sha256"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return private_data.find_private_data(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, relax=RELAX)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), url_filter.rules_table(spark, URL_RULES))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens laid out in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return byte_bpe.token_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle example, and of the text restored from it."""
    rows = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"), seed=1, plain_percent=10, spm_percent=20)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return rows.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def automaton_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = token_automaton.encode_texts(_table(spark, folder, "documents"), path)
    return token_automaton.decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all orders."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
