"""Jobs that keep tables: what they store, reruns, and runs that fail."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from callsight.operators import changes, reports
from callsight.plans import batch
from callsight.sources import snapshots
from callsight.sources.buckets import BucketedTable
from callsight.sources.tables import Tables
from tests.compare import as_multiset


def rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def half_up(scores):
    """Mean of scores in whole hundredths, rounded half away from zero."""
    if not scores:
        return None
    mean = Fraction(sum(round(100 * s) for s in scores), len(scores))
    return (1 if mean >= 0 else -1) * int(abs(mean) + Fraction(1, 2)) / 100


def test_dashboard_adds_up_to_the_stored_rows(spark, odd_dir, scratch):
    result = batch.refresh_dashboards(spark, odd_dir, scratch)
    stored = snapshots.read_latest(spark, f"{scratch}/processed")
    assert rows(stored) == rows(batch.enriched_transcripts(spark, odd_dir))
    assert rows(snapshots.read_latest(spark, f"{scratch}/dashboard")) == rows(result)

    groups, found = {}, result.collect()
    for r in stored.collect():
        month = r.date_created and r.date_created.strftime("%Y-%m")
        kind = None if r.sentiment is None else ("Positive" if r.sentiment > 0.25 else "Negative" if r.sentiment < -0.25 else "Neutral")
        values = {"month": month, "class": kind} | r.asDict()
        for report, (first, second) in reports.DASHBOARD.items():
            groups.setdefault((report, values[first], second and values[second]), []).append(r.sentiment)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        key: (len(scores), half_up([s for s in scores if s is not None])) for key, scores in groups.items()}
    assert len(found) == len(groups)


def test_a_failed_run_keeps_the_processed_table(spark, small_dir, scratch):
    root = f"{scratch}/processed"
    before = rows(snapshots.replace_table(spark.range(3), root))
    with pytest.raises(Exception):
        snapshots.replace_table(spark.range(3).where(F.raise_error(F.lit("stopped for this test")).isNull()), root)
    assert rows(snapshots.read_latest(spark, root)) == before


def test_conforming_and_other_rows_go_to_their_tables(spark, odd_dir, scratch):
    flagged = batch.conform_transcripts(spark, odd_dir, scratch)
    kept, aside = [snapshots.read_latest(spark, f"{scratch}/{name}") for name in ("interactions", "quarantine")]
    assert kept.count() + aside.count() == flagged.count() == Tables(spark, odd_dir).call_transcripts().count()
    assert aside.where("violation IS NULL").count() == 0 < aside.count()
    assert kept.columns == flagged.columns[:-1]


def test_changes_rewrite_only_their_buckets(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    res = batch.text_resources(t)
    feed = t.transcript_changes()
    expected = rows(changes.apply_changes(batch.enriched_transcripts(spark, odd_dir), feed, res))
    assert rows(batch.apply_transcript_changes(spark, odd_dir, scratch)) == expected
    table = BucketedTable(spark, f"{scratch}/processed_by_id", "interaction_id")
    before = table.locations()
    assert table.n_buckets == 16
    assert rows(batch.apply_transcript_changes(spark, odd_dir, scratch)) == expected and table.locations() == before

    key = feed.where("action = 'UPDATE'").first().interaction_id
    later = feed.where(F.col("interaction_id") == key).limit(1).withColumns(
        {"sequence": F.lit(10**9).cast("long"), "action": F.lit("DELETE"), "transcript": F.lit(None).cast("string")})
    assert len(changes.apply_to_table(table, later, res)) == 1
    assert sum(table.locations()[bucket] != before[bucket] for bucket in before) == 1
    assert changes.apply_to_table(table, feed, res) == []  # events before the deletion come too late
    left = Counter({row: n for row, n in expected.items() if row[0] != key})
    assert rows(changes.current_rows(table)) == left


def test_a_bucketed_table_may_be_empty(spark, scratch):
    table = BucketedTable(spark, scratch, "id", 4)
    table.replace(spark.range(0))
    assert table.read().count() == 0
    table.replace(table.with_bucket(spark.range(50)).where("_bucket = 2").drop("_bucket"), [2])
    assert table.read().count() == table.read([2]).count() > 0 == table.read([1]).count()


def test_write_once_keeps_the_first_rows(spark, scratch):
    assert snapshots.write_once(spark.range(3), f"{scratch}/batch=1")
    assert not snapshots.write_once(spark.range(9), f"{scratch}/batch=1")
    assert spark.read.parquet(scratch).count() == 3
