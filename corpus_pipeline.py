"""From raw documents to packed training sequences, in stages that can be run again one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm import near_duplicates, packing, private_data, quality, substring_dedup
from callsight.llm.jobs import tokenizer_file
from callsight.operators.prepare import keep_where_computed
from callsight.session import new_run_dir

# Documents that share this percentage of their shingles are near copies; training needs only one of them.
NEAR_COPY_PERCENT = 80


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the latest quality policy."""
    rows = quality.ledger(docs.select(F.struct("*").alias("row"), "text"), id_col="row")
    # A plain filter would be pushed down and measure the text anew for each of its words.
    return keep_where_computed(quality.apply_policy(rows), F.col("kept")).select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; rows without an id stay.

    Rows that repeat an id with another text are documents of their own.
    """
    groups = near_duplicates.near_duplicates(docs, percent=NEAR_COPY_PERCENT).where("kept AND doc_id IS NOT NULL")
    # A text without words is in no group and stands for itself.
    group = F.coalesce("component", F.struct("doc_id", "text_hash").cast("string").cast("binary"))
    kept = groups.groupBy(group).agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"))
    chosen = rows.join(kept, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"])
    return chosen.select("row.*").union(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of earlier ones; ``n_chars`` follows the new text."""
    other = [name for name in docs.columns if name not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *other).alias("other"))
    columns = {name: F.col("other").getField(name) for name in other} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return substring_dedup.remove_repeats(rows).select(*[columns[name].alias(name) for name in docs.columns])


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    masked = docs.withColumn("text", private_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document's tokens laid out in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("passage removal", drop_repeated_passages),
    ("private data masking", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is a table in the shared folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    base = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{base}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
