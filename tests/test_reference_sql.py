"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from callsight.plans import batch
from callsight.plans.reference_sql import reference_sql
from tests.compare import as_multiset, diff, duckdb_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(base, reference_sql()[name])
    df = getattr(batch, name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols
    assert as_multiset(got) == as_multiset(expected), diff(got, expected)
