"""One table over calls and chats, complaint phrases and cluster drift, each against a plain version."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from callsight.functions.wordlists import TextResources
from callsight.operators import complaints, unify
from callsight.plans import batch
from callsight.sources import snapshots
from callsight.sources.tables import Tables
from tests.compare import as_multiset


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_latest_delivery_of_each_call(spark):
    day = dt.date(2024, 5, 1)
    deliveries = [
        (1, day, "an older text", utc(2024, 5, 2)), (1, day, "the newer text", utc(2024, 5, 3)),
        (1, day, "stub", utc(2024, 5, 4)),  # too short to count
        (2, None, "same time", utc(2024, 5, 2)), (2, day, "same time", utc(2024, 5, 2)),
        (2, day, "same time, later text", utc(2024, 5, 2)),
        (3, None, "\U0001f600 after ￿ in code points", utc(2024, 5, 2)), (3, None, "￿ comes first", utc(2024, 5, 2)),
        (4, None, None, utc(2024, 5, 2)),
    ]
    expected = {(1, day, "the newer text"), (2, day, "same time"), (3, None, "￿ comes first")}
    for seed in range(3):
        rows = deliveries * 2
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "interaction_id long, date_created date, transcript string, loaded_at timestamp")
        got = [tuple(r) for r in unify.latest_deliveries(df.repartition(3)).collect()]
        assert len(got) == 3 and set(got) == expected


def test_dates_of_chats_are_utc(spark):
    df = spark.createDataFrame([(utc(2024, 5, 1, 23, 30),), (utc(1969, 12, 31, 23, 59),), (None,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(unify.utc_date(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.date(2024, 5, 1), dt.date(1969, 12, 31), None]


def test_unified_table_holds_every_interaction_once(spark, odd_dir, scratch):
    result = batch.unify_interactions(spark, odd_dir, scratch)
    found = as_multiset(tuple(r) for r in result.collect())
    assert found == as_multiset(tuple(r) for r in snapshots.read_latest(spark, f"{scratch}/all_interactions").collect())
    calls = {r.interaction_id for r in batch.drop_short_transcripts(spark, odd_dir).collect()}
    chats = batch.enrich_chat_sessions(spark, odd_dir).drop("started_at", "channel").collect()
    assert Counter((r[0], r[1]) for r in found.elements()) == Counter(
        [("call", i) for i in calls] + [("chat", r.session_id) for r in chats])
    enriched = {tuple(r)[1:] for r in chats} | {
        (r.transcript, r.original_language, r.translated_transcript, r.sentiment, r.primary_topic, r.secondary_topic)
        for r in batch.enriched_transcripts(spark, odd_dir).collect()}
    assert as_multiset(enriched).keys() >= {tuple(r[4:]) for r in found}


def word_lists(spark):
    return TextResources(
        spark.createDataFrame([("en", "the"), ("en", "and"), ("en", "is")], "lang string, word string"),
        sentiment_words=spark.createDataFrame(
            [(" Awful ", "negative"), ("great", "positive"), ("sick", "positive"), ("sick", "negative"), ("not", "negator")],
            "word string, kind string"))


def test_complaint_drivers_against_a_plain_version(spark):
    rng = random.Random(5)
    pieces = ["battery", "the screen", "hinge and strap", "AWFUL noise", "sick bass", "not loud", "charger", "cable", "box"]
    rows = [(rng.choice(["Buds", "Cam", " Cam", None]), rng.choice([-0.5, -0.25, -0.26, 0.4, None]),
             ", ".join(rng.choices(pieces, k=rng.randint(0, 4)))) for _ in range(200)]
    rows += rows[:20] + [("Calm", 0.5, "battery"), ("Grim", -0.5, "battery"), ("Grim", -0.9, None)]
    df = spark.createDataFrame(rows, "product string, sentiment double, translated_transcript string")
    for k in (2, 8):
        got = complaints.complaint_drivers(df, word_lists(spark), k=k).collect()

        groups = defaultdict(list)
        for product, score, text in rows:
            phrases = {p for piece in (text or "").lower().split(", ")
                       for p in piece.replace("the ", "").replace(" and ", "|").split("|") if p}
            groups[product].append((score is not None and score < -0.25,
                                    {p for p in phrases if not {"awful", "great", "sick"} & set(p.split())}))
        expected = set()
        for product, members in groups.items():
            share = Fraction(sum(bad for bad, _ in members), len(members))
            total = Counter(p for _, found in members for p in found)
            negative = Counter(p for bad, found in members if bad for p in found)
            ranked = sorted((-negative[p], n, p) for p, n in total.items() if Fraction(negative[p], n) > share)
            expected |= {(product, i, p, -bad, n) for i, (bad, n, p) in enumerate(ranked[:k], 1)}
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    # All of a group's rows are negative, or none: no phrase can stand out.
    assert not {"Calm", "Grim"} & {product for product, *_ in expected}


def test_cluster_drift_adds_up_to_the_dated_rows(spark, odd_dir):
    found = batch.topic_drift_by_cluster(spark, odd_dir).collect()
    dated = Counter(r.date_created.replace(day=1) for r in batch.drop_short_transcripts(spark, odd_dir).collect()
                    if r.date_created)
    assert {r.cluster for r in found} == set(range(8))
    sums = Counter()
    for r in found:
        sums[r.period] += r.n_interactions
        assert r.n_month == dated[r.period] and len(r.top_words) <= 5
    assert +sums == dated
