"""Assembling chat messages into one speaker-tagged transcript per session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def speaker_tag(speaker: Column) -> Column:
    """Speaker trimmed, first letter upper-case, rest lower-case; NULL gives 'Unknown'."""
    s = F.trim(speaker)
    return F.when(speaker.isNull(), F.lit("Unknown")).otherwise(
        F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30))))


def assemble_transcripts(turns: DataFrame, session: str = "session_id") -> DataFrame:
    """One transcript per session: lines ``Speaker: body`` in turn order, joined by LF.

    Identical messages count once and messages with a NULL or empty body are
    skipped. Messages are ordered by turn number (NULL last), then send time,
    body and speaker. ``channel`` is the smallest channel of the kept
    messages, ``started_at`` the first send time.

    One shuffle: the per-session set of distinct messages is built with
    partial aggregation, so redelivered copies are merged before the shuffle.
    """
    kept = turns.where(F.col("body").isNotNull() & (F.col("body") != ""))
    message = F.struct(
        F.col("turn_no").isNull().alias("no_turn"), F.col("turn_no").alias("turn_no"),
        F.col("sent_at").alias("sent_at"), F.col("body").alias("body"), F.col("speaker").alias("speaker"),
        F.col("channel").alias("channel"))
    grouped = kept.groupBy(session).agg(F.array_sort(F.collect_set(message)).alias("_msgs"))
    lines = F.transform("_msgs", lambda m: F.concat(speaker_tag(m["speaker"]), F.lit(": "), m["body"]))
    return grouped.select(
        session,
        F.array_min(F.transform("_msgs", lambda m: m["channel"])).alias("channel"),
        F.array_min(F.transform("_msgs", lambda m: m["sent_at"])).alias("started_at"),
        F.size("_msgs").cast("int").alias("n_turns"),
        F.array_join(lines, "\n").alias("transcript"))
