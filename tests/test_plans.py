"""Physical plans: no Cartesian products, Python only where a sequential fold needs it."""

from __future__ import annotations

import pytest

from careops.plans import anomaly, ingest

CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_admission_is_the_only_python_step(spark, small):
    plan = plan_text(ingest.admit_feedings(spark, small))
    assert "MapInPandas" in plan
    assert not any(op in plan for op in CARTESIAN)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = anomaly.weight_anomaly(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(weight)" in plan
    assert "ReadSchema: struct<record_id:string,a_id:string,weight:decimal(18,3),datetime:timestamp_ntz>" in plan
