"""Every named query runs to completion over the odd tables (nulls, repeated rows and keys)."""

import inspect

import pytest

from fxroll.plans import queries as q

NAMES = sorted(
    n for n, f in inspect.getmembers(q, inspect.isfunction) if f.__module__ == q.__name__ and not n.startswith("_")
)


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_tables(spark, odd, name):
    df = getattr(q, name)(spark, odd)
    assert df.count() >= 0
    assert len(set(df.columns)) == len(df.columns)
