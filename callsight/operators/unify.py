"""One interaction list over calls and chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.operators.prepare import drop_short


def utc_date(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def latest_deliveries(calls: DataFrame) -> DataFrame:
    """Each call once: (interaction_id, date_created, transcript) of its latest usable delivery.

    Deliveries of the same time are told apart by their text, then by their date (the smaller
    wins, a missing date loses), so neither row order nor copies matter. This is a minimum per
    id, which Spark takes within each partition first: an id that was delivered very often
    sends one row per partition.
    """
    delivery = F.struct(
        (-F.unix_micros("loaded_at")).alias("age"), F.col("transcript"),
        F.col("date_created").isNull().alias("undated"), F.col("date_created"))
    return (drop_short(calls).groupBy("interaction_id").agg(F.min(delivery).alias("latest"))
            .select("interaction_id", "latest.date_created", "latest.transcript"))


def unify(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Calls and assembled chat sessions as rows of one kind, keyed by (source, interaction_id)."""
    return latest_deliveries(calls).select(
        F.lit("call").alias("source"), "interaction_id", F.col("date_created").alias("interaction_date"),
        F.lit("call").alias("channel"), "transcript",
    ).unionByName(sessions.select(
        F.lit("chat").alias("source"), F.col("session_id").alias("interaction_id"),
        utc_date(F.col("started_at")).alias("interaction_date"), "channel", "transcript"))
