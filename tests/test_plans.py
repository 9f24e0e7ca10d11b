"""Physical plans: Python only where a model or a solver needs it, and no
operator that funnels all rows into one partition."""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from marketpanel import jobs

PYTHON_ALLOWED = {"score_posts_with_model", "sentiment_granger_test"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _batch_jobs():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def _single_partition_inputs(plan: str) -> list[str]:
    """Children of single-partition exchanges that are not keyless partial
    aggregates (which send one row per partition, as a global count does)."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                bad.append(child)
    return bad


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _batch_jobs())
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert not _single_partition_inputs(plan), plan
