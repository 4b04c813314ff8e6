"""Assembling chat messages that arrive as a stream into session transcripts.

A conversation is closed after ``gap`` without messages, using Spark's
session windows keyed by chat session. The watermark on the send time bounds
the state: once the watermark passes a session window's end, the window is
emitted once (append mode) and its state is dropped. Retransmitted identical
messages are merged by the set aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.operators.chat import speaker_tag


def stream_sessions(turns: DataFrame, gap: str = "30 minutes", lateness: str = "30 minutes") -> DataFrame:
    """One transcript per (chat session, conversation) closed after ``gap`` of silence."""
    kept = (turns.where(F.col("body").isNotNull() & (F.col("body") != ""))
            .withWatermark("sent_at", lateness))
    message = F.struct(
        F.col("turn_no").isNull().alias("no_turn"), F.col("turn_no").alias("turn_no"),
        F.col("sent_at").alias("sent_at"), F.col("body").alias("body"), F.col("speaker").alias("speaker"),
        F.col("channel").alias("channel"))
    grouped = (kept.groupBy("session_id", F.session_window("sent_at", gap).alias("conversation"))
               .agg(F.array_sort(F.collect_set(message)).alias("_msgs")))
    lines = F.transform("_msgs", lambda m: F.concat(speaker_tag(m["speaker"]), F.lit(": "), m["body"]))
    return grouped.select(
        "session_id",
        F.col("conversation.start").alias("started_at"),
        F.col("conversation.end").alias("closed_at"),
        F.array_min(F.transform("_msgs", lambda m: m["channel"])).alias("channel"),
        F.size("_msgs").cast("int").alias("n_turns"),
        F.array_join(lines, "\n").alias("transcript"))


def with_open_sessions(emitted: DataFrame, turns: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """All sessions of a feed that has ended: those a stream emitted, and those it still held open.

    ``turns`` holds every message of the feed. No further message can extend the open
    sessions, so they are assembled as they stand. A conversation that overlaps an emitted one
    is that one, even if the stream dropped its first messages as too late.
    """
    done = emitted.select(F.col("session_id").alias("_session"), F.col("started_at").alias("_start"),
                          F.col("closed_at").alias("_end"), F.lit(True).alias("_done"))
    every = stream_sessions(turns, gap)
    same = (F.col("session_id").eqNullSafe(F.col("_session"))
            & (F.col("started_at") < F.col("_end")) & (F.col("_start") < F.col("closed_at")))
    # Spark would push an anti join below the aggregation, where windows aren't merged yet, and leave parts of sessions.
    joined = every.join(done, same, "left")
    return emitted.unionByName(joined.where(F.col("_done").isNull()).select(every.columns))
