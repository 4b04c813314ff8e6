"""The taxonomy load: values kept exactly, the length limit enforced, versions replaced whole."""

import pytest

from callsight.sources import snapshots, taxonomy

PAIRS = [("Billing", "Duplicate charge"), ("  billing ", "N/A"), ("Customer's account", None),
         (None, "Orphan"), ("Billing", "Duplicate charge")]


def test_values_are_kept_exactly(spark):
    got = taxonomy.checked_taxonomy(taxonomy.taxonomy_from_pairs(spark, PAIRS)).collect()
    assert sorted(((r["topic"], r["subtopic"]) for r in got), key=repr) == sorted(PAIRS, key=repr)


def test_over_long_value_fails_even_a_count(spark):
    rows = taxonomy.taxonomy_from_pairs(spark, PAIRS + [("Billing", "x" * 256)])
    with pytest.raises(Exception):
        taxonomy.checked_taxonomy(rows).count()
    at_limit = taxonomy.taxonomy_from_pairs(spark, [("t" * 255, "s" * 255)])
    assert taxonomy.checked_taxonomy(at_limit).count() == 1


def test_failed_replace_keeps_previous_version(spark, scratch):
    root = f"{scratch}/taxonomy"
    first = taxonomy.replace_taxonomy(taxonomy.taxonomy_from_pairs(spark, PAIRS), root)
    with pytest.raises(Exception):
        taxonomy.replace_taxonomy(taxonomy.taxonomy_from_pairs(spark, [("y" * 300, None)]), root)
    assert snapshots.latest_snapshot(spark, root) == first
    assert snapshots.read_latest(spark, root).count() == len(PAIRS)
