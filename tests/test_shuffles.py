"""How often the rows of a large export are dealt out anew, read from Spark's plans."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from demandlens import session
from demandlens.operators.forecast import fit_levels, forecast
from demandlens.operators.level_shifts import batch_cuts, best_cuts
from demandlens.operators.panel import CONTEXT_MEANS, context_weeks
from demandlens.plans import forecasting, monitoring, quality, segments
from demandlens.plans.inputs import merged_rows, prebuilt_merged, raw_tables
from demandlens.streaming.ingest import newest_attempts
from sql_checks import data_dir


@pytest.fixture
def large(spark):
    """Joins as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("analysis, shuffles", [
    (segments.pair_stats, 2), (quality.pair_cadence_summary, 2),  # sales and context
    (segments.pair_stats_approx, 2), (monitoring.demand_level_shifts, 1),  # sales only
])
def test_series_are_dealt_out_once(large, analysis, shuffles):
    assert plan(analysis(large, data_dir("sf0.001"))).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize("analysis", [quality.duplicate_key_count, quality.gap_distribution, quality.pair_cadence_summary, quality.series_gaps,
                                      segments.pair_stats, forecasting.forecast_feature_table, forecasting.forecast_baseline_backtest])
def test_larger_exports_are_dealt_into_more_parts(large, monkeypatch, analysis):
    monkeypatch.setattr(session, "ROWS_PER_PART", 400)
    parts = session.store_parts(raw_tables(large, data_dir("sf0.001"))["dept_sales"])
    assert parts > 20 and re.search(rf"hashpartitioning\(Store#\d+L, {parts}\), REPARTITION_BY_NUM", plan(analysis(large, data_dir("sf0.001"))))


def test_series_stay_whole_in_a_forecast(large):
    weeks = "array(struct(date'2021-01-01' as Date, 5D as Weekly_Sales), struct(date'2021-01-08' as Date, 7D as Weekly_Sales))"
    series = large.range(3).selectExpr("id as Store", "1 as Dept", f"{weeks} as weeks", f"{weeks} as ahead")
    rows = forecast(*fit_levels(series))
    assert "hashpartitioning(Store" not in plan(rows) and rows.count() == 6


def test_only_representative_pairs_are_joined_to_context(large):
    text = plan(segments.representative_pair_series(large, data_dir("sf0.001")))
    assert text.count("LeftSemi") == 2  # sales and context


def test_panel_rows_are_not_copied_per_column(large):
    text = plan(forecasting.panel_rows(large, data_dir("sf0.001")))
    assert "Expand" not in text and text.count("Exchange hashpartitioning") == 3  # sales, context and stores


def test_context_of_a_week_is_collected_once(spark):
    columns = ", ".join(f"{c} double" for c in CONTEXT_MEANS)
    day = dt.date(2021, 1, 1)
    rows = [(1, day, True, *[x] * 9) for x in (1.0, 1.0, 2.0, 6.0, None)] + [(2, day, False, 0.5, *[None] * 8)]
    weeks = context_weeks(spark.createDataFrame(rows, f"Store long, Date date, IsHoliday boolean, {columns}"))
    assert plan(weeks).count("collect_set(") == 2  # in each task, then for the whole week
    assert sorted(weeks.collect()) == [(1, day, True, 5, *[3.0] * 9), (2, day, False, 1, 0.5, *[None] * 8)]


def test_series_searched_together_have_the_cuts_of_each_alone():
    rng = np.random.default_rng(3)
    series = [rng.normal(0, 1, n) + 9 * (np.arange(n) > n // 2) * (k % 2) for k, n in enumerate([5, 30, 40, 30, 40, 26] * 4)]
    found = batch_cuts(series)
    assert found == [best_cuts(values) for values in series] and any(found)


def test_a_run_computes_pair_statistics_once(spark, monkeypatch):
    folder, saved = data_dir("sf0.001"), []
    keep = segments.materialize
    monkeypatch.setattr(segments, "materialize", lambda df: saved.append(1) or keep(df))
    alone = segments.quadrant_counts(spark, folder).collect()
    with prebuilt_merged(folder, merged_rows(spark, folder)):
        assert sorted(segments.quadrant_counts(spark, folder).collect()) == sorted(alone)
        segments.stability_tiers(spark, folder)
    assert len(saved) == 2
