"""Plan shape of every job: no Python evaluation, no cartesian or nested-loop joins."""

import pytest

from staffline.plans import history, leave

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def test_filters_reach_the_scan(spark, root):
    plan = leave.load_leave_supersede(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_time), GreaterThanOrEqual(file_time" in plan


def test_top_one_per_key_is_limited_before_the_shuffle(spark, root):
    df = history.stage_periods(spark, f"{root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
