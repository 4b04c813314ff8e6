"""The interaction change feed: de-duplication, latest state, upserts and merges.

Latest-event selection uses ``max_by`` in a grouped aggregation rather than a
ranking window: Spark reduces each partition to one candidate per key before
the shuffle, so an interaction with very many events never lands whole in one
task. The merges are anti joins on the key followed by a union, which Spark
plans as a broadcast join when the changed keys are small (checked by AQE at
run time) and as a sort-merge join, with skewed partitions split, otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.wordlists import TextResources
from callsight.operators.enrich import ENRICHED_COLUMNS, enrich, enrich_text
from callsight.operators.prepare import MIN_TRANSCRIPT_CHARS
from callsight.sources.buckets import BUCKET, BucketedTable

IMAGE_COLUMNS = ["date_created", "language", "country", "product", "category", "damage_type",
                 "transcript"]
UPSERT_ACTIONS = ("INSERT", "UPDATE")


def dedupe_events(changes: DataFrame, key: str = "interaction_id", sequence: str = "sequence") -> DataFrame:
    """One row per (key, sequence): redelivered events are identical, keep any one."""
    return changes.dropDuplicates([key, sequence])


def inserts_only(changes: DataFrame, action: str = "action") -> DataFrame:
    """Only insert events (exact, case-sensitive match); repeats are kept."""
    return changes.where(F.col(action) == "INSERT")


def latest_events(changes: DataFrame, key: str = "interaction_id", sequence: str = "sequence") -> DataFrame:
    """The event with the highest sequence per key, whatever the arrival order.

    Redelivered copies of an event are identical, so they need no separate
    de-duplication here.
    """
    payload = [c for c in changes.columns if c != key]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(sequence)).alias("_e"))
    return latest.select(key, *[F.col("_e")[c].alias(c) for c in payload])


def upserted_rows(latest: DataFrame, key: str = "interaction_id") -> DataFrame:
    """Interaction rows built from latest INSERT/UPDATE events (loaded_at = changed_at)."""
    return (latest.where(F.col("action").isin(*UPSERT_ACTIONS))
            .select(key, *IMAGE_COLUMNS, F.col("changed_at").alias("loaded_at")))


def upsert_interactions(target: DataFrame, changes: DataFrame, key: str = "interaction_id") -> DataFrame:
    """Bring an interaction table up to date with the change feed.

    Rows of keys without events are kept unchanged (repeats kept); each key
    with events gets one row from its latest event unless that is a DELETE.
    """
    latest = latest_events(changes, key)
    untouched = target.join(latest.select(key), key, "left_anti")
    return untouched.unionByName(upserted_rows(latest, key).select(*target.columns))


def apply_changes(processed: DataFrame, changes: DataFrame, res: TextResources,
                  key: str = "interaction_id") -> DataFrame:
    """Merge the change feed into enriched rows, re-enriching changed keys only.

    Earlier rows of a changed key, repeats included, are replaced by the
    enrichment of its latest row image (which yields no row when the
    transcript is too short); deleted keys disappear. Rerunning with the same
    feed gives the same result.
    """
    latest = latest_events(changes, key)
    untouched = processed.join(latest.select(key), key, "left_anti")
    fresh = enrich(upserted_rows(latest, key), res)
    return untouched.unionByName(fresh.select(*processed.columns))


ROW_COLUMNS = ["interaction_id", "date_created", "language", "country", "product", "category",
               "damage_type", "transcript", "loaded_at", *ENRICHED_COLUMNS]


def change_outcomes(events: DataFrame, res: TextResources) -> DataFrame:
    """Per interaction: its latest event's sequence, whether a row exists, and that row."""
    latest = latest_events(events)
    rows = latest.select(
        "interaction_id", "sequence",
        (F.col("action").isin("INSERT", "UPDATE")
         & (F.length("transcript") > MIN_TRANSCRIPT_CHARS)).alias("present"),
        "date_created", "language", "country", "product", "category", "damage_type", "transcript",
        F.col("changed_at").alias("loaded_at"))
    return enrich_text(rows, res)


# ---- the stored table ---------------------------------------------------------
def store_processed(enriched: DataFrame, table: BucketedTable) -> None:
    """Store enriched rows as the table that :func:`apply_to_table` keeps up to date."""
    table.replace(enriched.select(*ROW_COLUMNS, F.lit(None).cast("long").alias("sequence"), F.lit(True).alias("present")))


def apply_to_table(table: BucketedTable, changes: DataFrame, res: TextResources) -> list[int]:
    """Bring the stored table up to date with the change feed; return the buckets it rewrote.

    The table remembers the sequence of the last event applied to each interaction, also where that
    event left no row. Events up to it are skipped, so a repeated or late feed changes nothing.
    Only changed interactions are enriched, and only their buckets are read in full.
    """
    latest = latest_events(changes)
    applied = (table.read().where(F.col("sequence").isNotNull())
               .select("interaction_id", F.col("sequence").alias("_applied")))
    # Checkpointed, as it is used three times and the table changes underneath.
    fresh = (latest.join(applied, "interaction_id", "left")
             .where(F.col("_applied").isNull() | (F.col("sequence") > F.col("_applied")))
             .drop("_applied").checkpoint())
    buckets = sorted(row[0] for row in table.with_bucket(fresh).select(BUCKET).distinct().collect())
    if buckets:
        untouched = table.read(buckets).join(fresh.select("interaction_id"), "interaction_id", "left_anti")
        table.replace(untouched.unionByName(change_outcomes(fresh, res)), buckets)
    return buckets


def current_rows(table: BucketedTable) -> DataFrame:
    """The enriched interactions that the table holds now."""
    return table.read().where("present").select(*ROW_COLUMNS)
