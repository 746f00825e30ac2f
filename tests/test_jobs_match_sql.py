"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from skyledger.plans.catalog import JOBS, get_reference_sql
from tests.comparison import assert_matches_sql
from tests.plans import get_physical_plan

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, snapshot_plans, name):
    result = JOBS[name](spark, data_dir)
    plan = "".join([*snapshot_plans, get_physical_plan(result)])
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_matches_sql(result, get_reference_sql(name), data_dir)
