"""Continuously updated reports over streams of processed interactions.

Both reports keep running aggregates in Spark's checkpointed state store and
publish the updated result after each micro-batch. Their group keys (topics;
call dates times topics) grow with the calendar, not with the data, so state
stays small without a watermark; late rows are therefore never dropped and
past days keep being updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.functions.text import mean_in_hundredths, to_hundredths
from callsight.sources.snapshots import write_snapshot


def topic_sentiment_state(processed: DataFrame) -> DataFrame:
    """Running per-topic row count, sum of sentiment hundredths and scored count."""
    h = to_hundredths("sentiment")
    return processed.groupBy("primary_topic").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.sum(h).alias("sum_hundredths"),
        F.count(h).alias("n_scored"))


def finish_topic_sentiment(state: DataFrame) -> DataFrame:
    """Exact rounded mean from the running sums."""
    return state.select(
        "primary_topic", "n_interactions",
        (mean_in_hundredths(F.col("sum_hundredths"), F.col("n_scored")) / F.lit(100.0))
        .cast("double").alias("avg_sentiment_score"))


def daily_volume_state(enriched: DataFrame) -> DataFrame:
    """Running count per (call date, primary topic) for rows with a call date."""
    return (enriched.where(F.col("date_created").isNotNull())
            .groupBy("date_created", "primary_topic")
            .agg(F.count(F.lit(1)).alias("n_interactions")))


def publish_complete(state: DataFrame, finish, target_dir: str, checkpoint_dir: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation and publish its result as a new version of ``target_dir`` per micro-batch.

    The aggregation runs in complete mode: every micro-batch hands over the
    whole (small) result. Readers take the latest version
    (:func:`callsight.sources.snapshots.read_latest`), so they always find a whole one.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(finish(batch), target_dir)

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
