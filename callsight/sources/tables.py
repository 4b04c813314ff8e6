"""Reading the interaction tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsight import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               spread: bool = False) -> DataFrame:
    """Read one table, with its declared schema when callsight knows it.

    ``spread=True`` is for the large text tables: when the scan yields fewer
    partitions than the cluster has cores (a small input stored as one or two
    row groups), the rows are dealt round-robin over all cores so that the
    per-row text work runs in parallel. Large inputs already scan with many
    partitions and are left untouched, so no shuffle is added at scale.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if spread:
        df = spread_small_input(df)
    return df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all cores if its scan is narrower than that."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str, spread: bool = False) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, spread=spread)

    def call_transcripts(self) -> DataFrame:
        return self.read("call_transcripts", spread=True)

    def transcript_changes(self) -> DataFrame:
        return self.read("transcript_changes", spread=True)

    def chat_turns(self) -> DataFrame:
        return self.read("chat_turns")

    def model_responses(self) -> DataFrame:
        return self.read("model_responses")

    def landed_csv(self) -> DataFrame:
        return self.read("landed_csv", spread=True)

    def topic_taxonomy(self) -> DataFrame:
        return self.read("topic_taxonomy")

    def discovery_runs(self) -> DataFrame:
        return self.read("discovery_runs")

    def stop_words(self) -> DataFrame:
        return self.read("stop_words")

    def sentiment_words(self) -> DataFrame:
        return self.read("sentiment_words")

    def glossary(self) -> DataFrame:
        return self.read("glossary")
