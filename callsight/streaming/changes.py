"""Applying the interaction change feed to the processed table, micro-batch by micro-batch.

Each micro-batch reduces its events to the latest per interaction, enriches
the row images of inserts and updates, and writes the outcome to a change log
under ``log/batch_id=<id>``. A batch's folder appears when it is complete and is written
once, so a replayed micro-batch changes nothing. The current processed table is the base snapshot merged with
the log on read: per interaction the logged outcome with the highest sequence
wins, so late or redelivered events never override a later sequence, and
only changed interactions are ever re-enriched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.functions.wordlists import TextResources
from callsight.operators.changes import ROW_COLUMNS, change_outcomes
from callsight.schemas import TRANSCRIPT_CHANGES
from callsight.streaming.batches import append_batches

def start_change_stream(spark: SparkSession, changes_dir: str, log_dir: str, checkpoint_dir: str,
                        res: TextResources, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the change feed under ``changes_dir`` into the change log ``log_dir``."""
    reader = spark.readStream.schema(TRANSCRIPT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(changes_dir)

    return append_batches(feed, lambda batch: change_outcomes(batch, res), log_dir, checkpoint_dir, trigger)


def merged_table(base: DataFrame, log: DataFrame) -> DataFrame:
    """The processed table: ``base`` with the change log applied.

    Base rows of interactions without logged changes pass unchanged; a changed
    interaction is represented by its highest-sequence outcome, if a row.
    """
    outcome_cols = [c for c in log.columns if c not in ("interaction_id", "batch_id")]
    latest = (log.groupBy("interaction_id")
              .agg(F.max_by(F.struct(*outcome_cols), F.col("sequence")).alias("_o"))
              .select("interaction_id", *[F.col("_o")[c].alias(c) for c in outcome_cols]))
    untouched = base.join(latest.select("interaction_id"), "interaction_id", "left_anti")
    current = latest.where(F.col("present")).select(*ROW_COLUMNS)
    return untouched.select(*ROW_COLUMNS).unionByName(current)


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(log_dir)
