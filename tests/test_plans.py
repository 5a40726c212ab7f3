"""Physical plans: no Python on the data path, no cross joins, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from test_against_sql import JOBS
from tidemark.plans import history_jobs


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


LAZY = sorted(n for n in JOBS if n not in {"quarantined", "silver", "change_log", "gated_full_history", "legacy_rows"})


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_cross_join(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_full_history_prunes_the_before_image_and_pushes_the_op_filter(spark, sf001):
    plan = _plan(history_jobs.full_history(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("before" not in line for line in scan)
    assert any("PushedFilters" in line and "op" in line for line in plan.splitlines())


def test_full_history_windows_are_per_key_and_bucket(spark, sf001):
    plan = _plan(history_jobs.full_history(spark, sf001))
    windows = [line for line in plan.splitlines() if line.strip().startswith("Arguments") and "windowspecdefinition" in line]
    assert windows
    per_key_only = [w for w in windows if "trip_id#" in w and "__b#" not in w]
    assert len(per_key_only) <= 2
