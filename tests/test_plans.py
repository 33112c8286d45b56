"""Physical plan shape: no pair-producing joins, no Python evaluation, bounded map-side tails."""

import pytest

from fxroll.plans import queries as q

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["verify_results", "verify_results_strict", "match_results", "result_differences",
                                  "duplicate_docs", "reconcile_layers", "apply_corrections"])
def test_no_pair_joins(spark, small, name):
    plan = plan_of(getattr(q, name)(spark, small))
    assert not any(j in plan for j in PAIR_JOINS), plan


@pytest.mark.parametrize("name", ["parse_trades", "rollup_trades", "batch_recompute", "load_test_rollup",
                                  "pair_rate_windows"])
def test_no_python_in_plan(spark, small, name):
    plan = plan_of(getattr(q, name)(spark, small))
    assert not any(p in plan for p in PYTHON)


def test_verification_needs_one_aggregation_shuffle(spark, small):
    plan = plan_of(q.verify_results(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_rollup_shuffles_keys_not_trades(spark, small):
    """Before the shuffles on the key, sums are partly aggregated and rates cut to the last of each key."""
    plan = plan_of(q.rollup_trades(spark, small))
    assert "partial_sum" in plan and "WindowGroupLimit" in plan and ", Partial" in plan
    for part in plan.split("Exchange hashpartitioning(")[1:]:
        below = part.splitlines()[1]
        assert "Aggregate(" in below or "WindowGroupLimit" in below, below
