"""The history of interactions, against records made up for these tests and the merged table."""

import datetime as dt
import random

from callsight.operators.history import versions
from callsight.plans import batch
from tests.compare import as_multiset


def at(day):
    return dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc)


def test_versions_follow_records_in_effect(spark):
    calls = [
        (1, at(1), "first"), (1, at(3), "third"), (1, at(3), "that is third"), (1, at(3), None),
        (2, at(9), "lands after its change"), (3, at(1), "first"), (4, at(1), "first"),
    ]
    events = [
        (1, 7, "UPDATE", at(5), "fifth"), (1, 9, "DELETE", at(6), None), (1, 12, "INSERT", at(8), "back again"),
        (2, 1, "UPDATE", at(4), "changed"), (3, 1, "UPDATE", at(4), "same time"), (3, 2, "UPDATE", at(4), "as this"),
        (5, 3, "INSERT", at(2), "only here"), (5, 4, "UPDATE", at(6), "too early"), (5, 5, "UPDATE", at(4), "final"),
    ] * 2
    rng = random.Random(1)
    rng.shuffle(events)
    values = "transcript string, date_created date, product string, country string"
    calls = spark.createDataFrame([(*r, None, None, "DE") for r in calls * 2],
                                  f"interaction_id long, loaded_at timestamp, {values}")
    events = spark.createDataFrame(
        [(*r, None, None, "DE", None, None, None) for r in events],
        f"interaction_id long, sequence long, action string, changed_at timestamp, {values}, "
        "language string, category string, damage_type string")
    got = sorted((r.interaction_id, r.transcript, r.valid_from.day, r.valid_to and r.valid_to.day)
                 for r in versions(calls.repartition(3), events.repartition(3)).collect())
    assert got == [
        (1, "back again", 8, None), (1, "fifth", 5, 6), (1, "first", 1, 3), (1, "that is third", 3, 5),
        (2, "changed", 4, None), (3, "as this", 4, None), (3, "first", 1, 4), (4, "first", 1, None),
        (5, "final", 4, None), (5, "only here", 2, 4)]


def test_current_versions_are_the_merged_table(spark, odd_dir, scratch):
    columns = ["interaction_id", "date_created", "transcript", "translated_transcript", "sentiment", "primary_topic"]
    changed = {r.interaction_id for r in batch.inserts_only(spark, odd_dir).collect()} | {
        r.interaction_id for r in batch.dedupe_change_events(spark, odd_dir).collect()}
    current = batch.interaction_history(spark, odd_dir, scratch).where("valid_to IS NULL").select(columns).collect()
    merged = batch.apply_transcript_changes(spark, odd_dir, scratch).select(columns).collect()
    of_changed = [as_multiset(tuple(r) for r in rows if r.interaction_id in changed) for rows in (current, merged)]
    assert of_changed[0] == of_changed[1] and of_changed[0]
