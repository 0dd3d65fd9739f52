"""Every query with reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from fwlens.plans import queries as q
from fwlens.plans.reference_sql import reference_sql
from helpers import duck_rows, multiset, rows_of

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)


def check(spark, folder, name):
    df = getattr(q, name)(spark, folder)
    cols, expected = duck_rows(folder, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert len(got) == len(expected)
    assert multiset(got) == multiset(expected)
