"""Complaint outbreaks and drivers of sentiment changes, each against a plain version."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from callsight.operators import complaints, reports

SCHEMA = "product string, primary_topic string, date_created date, sentiment double"


def made_up_rows(seed, n, days):
    rng = random.Random(seed)
    rows = [(rng.choice(["Buds", "Cam", None]), rng.choice(["Battery", "Returns", None]),
             dt.date(2024, 1, 28) + dt.timedelta(rng.choice(days)), rng.choice([-0.9, -0.5, -0.25, 0.1, 0.75, None]))
            for _ in range(n)]
    return rows + rows[:9] + [("Buds", "Battery", None, -0.9), ("Calm", "Battery", dt.date(2024, 2, 1), 0.5)]


@pytest.mark.parametrize("seed", range(3))
def test_outbreaks_are_the_best_of_all_stretches(spark, seed):
    rows = made_up_rows(seed, 150, range(0, 30, 2))
    groups, every = defaultdict(Counter), Counter()
    for product, topic, day, score in rows:
        if day and score is not None and score < -0.25:
            groups[product, topic][day] += 1
            every[day] += 1
    expected = {}
    for key, days in groups.items():
        total, stretches = sum(days.values()), []
        for a in days:
            for b in days:
                if a <= b:
                    own, of_all = [sum(n for d, n in c.items() if a <= d <= b) for c in (days, every)]
                    normal = Fraction(of_all * total, sum(every.values()))
                    stretches.append((normal - own, b - a, a, b, own, normal))
        _, _, a, b, own, normal = min(stretches)
        expected[key] = (a, b, own, pytest.approx(float(normal)), total)
    got = complaints.complaint_outbreaks(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected


def test_effects_of_topics_explain_each_change(spark):
    rows = made_up_rows(4, 120, [0, 1, 5, 9, 80, 81, 120]) + [("Cam", "New topic", dt.date(2024, 2, 3), 0.5)]
    months = defaultdict(lambda: defaultdict(list))
    for _, topic, day, score in rows:
        if day and score is not None:
            months[day.replace(day=1)][topic].append(score)
    periods = sorted(months)
    expected = {}
    for before, period in zip(periods, periods[1:]):
        old, new = months[before], months[period]
        n0, n1 = [sum(map(len, m.values())) for m in (old, new)]
        m0, m1 = [sum(map(sum, m.values())) / n for m, n in ((old, n0), (new, n1))]
        for topic in old.keys() | new.keys():
            a, b = old.get(topic, []), new.get(topic, [])
            w0, w1, s0, s1 = len(a) / n0, len(b) / n1, sum(a or b) / len(a or b), sum(b or a) / len(b or a)
            expected[period, topic] = pytest.approx(
                ((w0 + w1) / 2 * (s1 - s0), (w1 - w0) * ((s0 + s1) / 2 - (m0 + m1) / 2), m1 - m0), abs=1e-9)
    got = reports.sentiment_change_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected
    for period in periods[1:]:
        month = [r for r in got if r.period == period]
        assert sum(r.tone_effect + r.volume_effect for r in month) == pytest.approx(month[0].total_change, abs=1e-8)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert complaints.complaint_outbreaks(empty).count() == reports.sentiment_change_drivers(empty).count() == 0
