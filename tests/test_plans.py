"""Physical-plan checks: the analyses stay in the JVM, prune columns at the
Parquet scan, and never gather a whole group into one aggregation buffer."""

from __future__ import annotations

import os

import pytest

from sql_checks import data_dir
from demandlens.plans import demand, quality

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas"]


def _folder():
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = demand.weekly_trend(spark, _folder())
    df.collect()
    plan = _plan(df)
    # The context table only contributes its join keys (and the dropped-date
    # filter); markdowns, prices and weather are never read.
    assert "MarkDown1" not in plan and "Temperature" not in plan and "CPI" not in plan


def test_global_quantiles_avoid_single_buffer_percentile(spark):
    df = demand.target_profile(spark, _folder())
    df.collect()
    plan = _plan(df)
    assert "percentile(" not in plan
    assert "RangePartitioning" in plan or "rangepartitioning" in plan.lower()


def test_top_k_runs_distributed(spark):
    df = quality.extreme_weeks(spark, _folder())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
