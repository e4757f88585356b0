"""Panel, features, forecasts, stock policy and monitoring on rows made up for each test."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from demandlens.operators.forecast import simulate_stock, stock_policy
from demandlens.operators.level_shifts import best_cuts, level_shifts
from demandlens.operators.panel import split_by_time, weekly_panel, with_features
from demandlens.plans import forecasting, monitoring
from demandlens.sources.schemas import DEPT_SALES_SCHEMA, STORE_FEATURES_SCHEMA, STORES_SCHEMA
from demandlens.streaming.panel import update_panel
from sql_checks import assert_rows_match, data_dir

FRIDAY = date(2021, 1, 1)
PANEL = "Store long, Dept int, Date date, Weekly_Sales double"


def week(k: int) -> date:
    return FRIDAY + timedelta(days=7 * k)


def text(day: date) -> str:
    return day.strftime("%d/%m/%Y")


def context(store: int, k: int, temperature=50.0, markdown=None, holiday=False):
    return (store, text(week(k)), temperature, 3.0, markdown, None, None, None, None, 200.0, 7.0, holiday)


def exports(spark, sales, features, stores=((1, "A", 100), (2, "B", 200))):
    return (spark.createDataFrame(sales, DEPT_SALES_SCHEMA), spark.createDataFrame(features, STORE_FEATURES_SCHEMA), spark.createDataFrame(stores, STORES_SCHEMA))


def write_exports(folder, frames):
    for name, frame in zip(("dept_sales", "store_features", "stores"), frames):
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_panel_averages_restated_values_and_ignores_repeats(spark):
    sales = [(1, 1, text(week(0)), 10.0, False), (1, 1, text(week(0)), 20.0, False), (1, 1, text(week(1)), None, False), (9, 1, text(week(0)), 5.0, True)]
    features = [context(1, 0, 40.0), context(1, 0, 60.0, "8", True)]
    once = {(r.Store, r.Date): r for r in weekly_panel(*exports(spark, sales, features)).collect()}
    again = {(r.Store, r.Date): r for r in weekly_panel(*exports(spark, sales + sales[:1] * 3, features + features[1:])).collect()}
    r = once[1, week(0)]
    assert (r.Weekly_Sales, r.Temperature, r.MarkDown1, r.IsHoliday, r.Type, r.n_rows, r.is_restated) == (15.0, 50.0, 8.0, True, "A", 4, True)
    assert (once[1, week(1)].Weekly_Sales, once[1, week(1)].is_restated, once[1, week(1)].n_rows) == (None, False, 1)
    assert (once[9, week(0)].IsHoliday, once[9, week(0)].Size) == (None, None)
    assert again[1, week(0)].n_rows == 15
    for key, row in once.items():
        assert {**row.asDict(), "n_rows": 0} == {**again[key].asDict(), "n_rows": 0}


def test_lags_and_means_go_by_date_across_a_missing_week(spark):
    weeks = [0, 1, 2, 4, 5, 52, 53]  # week 3 is missing
    panel = weekly_panel(*exports(spark, [(1, 1, text(week(k)), float(k), False) for k in weeks], []))
    rows = {r.Date: r for r in split_by_time(with_features(panel)).collect()}
    r = rows[week(4)]
    assert (r.lag_1w, r.lag_2w, r.lag_4w, r.lag_52w, r.mean_4w, r.mean_8w) == (None, 2.0, 0.0, None, 1.0, 1.0)
    assert (rows[week(52)].lag_52w, rows[week(53)].lag_52w, rows[week(52)].mean_8w) == (0.0, 1.0, None)
    # Six of seven rows are the first 80% or more.
    assert [rows[week(k)].split for k in weeks] == ["train"] * 6 + ["test"]


@pytest.fixture(scope="module")
def seasonal(spark):
    """Two years of 2 stores x 3 departments with a season and noise; context runs four weeks on."""
    rng = random.Random(1)
    sales = [(s, d, text(week(k)), round(1000 * s * d * (1 + 0.5 * math.sin(k * math.tau / 52)) * rng.uniform(0.9, 1.1), 2), False)
             for s in (1, 2) for d in (1, 2, 3) for k in range(104)]
    sales.append((2, 9, text(week(103)), 50.0, False))  # a pair without earlier weeks
    return sales, [context(s, k) for s in (1, 2) for k in range(108)]


def test_forecasts_beat_the_last_value_and_never_see_held_out_sales(spark, seasonal, tmp_path):
    sales, features = seasonal
    rows = forecasting.demand_forecast(spark, write_exports(tmp_path / "a", exports(spark, sales, features))).collect()
    test = [r for r in rows if r.part == "test"]
    first = min(r.Date for r in test)
    last = {(s, d): y for s, d, t, y, _ in sales if t == text(first - timedelta(days=7))}
    known = [r for r in test if (r.Store, r.Dept) in last]
    assert sum(abs(r.Weekly_Sales - r.forecast) for r in known) < 0.6 * sum(abs(r.Weekly_Sales - last[r.Store, r.Dept]) for r in known)
    assert all(math.isfinite(r.forecast) for r in rows)
    future = [(r.Store, r.Dept, r.Date) for r in rows if r.part == "future"]
    assert sorted(future) == [(s, d, week(k)) for s in (1, 2) for d in (1, 2, 3, 9)[:3 + (s == 2)] for k in range(104, 108)]
    changed = [(s, d, t, y * 7 if t in {text(r.Date) for r in test} else y, h) for s, d, t, y, h in sales]
    after = forecasting.demand_forecast(spark, write_exports(tmp_path / "b", exports(spark, changed, features))).where("part = 'test'")
    assert_rows_match(after.drop("Weekly_Sales").collect(), [(r.Store, r.Dept, r.Date, r.part, r.forecast) for r in test])


def test_forecasts_of_all_levels_add_up(spark, seasonal, tmp_path):
    rows = forecasting.coherent_forecast(spark, write_exports(tmp_path, exports(spark, *seasonal))).collect()
    sums = defaultdict(float)
    for r in rows:
        if r.level == "pair":
            for node in ((None, r.Dept), (r.Store, None), (None, None)):
                sums[node, r.Date, r.part] += r.forecast
    others = {((r.Store, r.Dept), r.Date, r.part): r.forecast for r in rows if r.level != "pair"}
    assert others == pytest.approx(dict(sums))


def test_stock_simulation_matches_a_plain_loop(spark):
    rng = random.Random(4)
    train = [(1, d, week(k), rng.uniform(-5, 100)) for d in range(5) for k in range(20)]
    test = [(1, d, week(k), rng.choice([None, -3.0, rng.uniform(0, 200)])) for d in range(6) for k in range(30, 60)]
    policy = stock_policy(spark.createDataFrame(train, PANEL))
    levels = {r.Dept: r for r in policy.collect()}
    got = {r.Dept: tuple(r)[2:] for r in simulate_stock(spark.createDataFrame(test, PANEL).repartition(5), policy).collect()}
    assert sorted(got) == list(range(5))
    for d, found in got.items():
        stock, orders, lost, held, demands = levels[d].order_up_to, [0.0, 0.0], [], [], [max(y, 0.0) for _, k, _, y in test if k == d and y is not None]
        for need in demands:
            lost.append(need - stock if need - stock >= 0.01 else 0.0)
            stock = max(stock - need, 0.0)
            held.append(stock)
            stock += orders[-2]
            orders.append(levels[d].order_up_to - stock - orders[-1] if stock + orders[-1] < levels[d].reorder_point + 0.01 else 0.0)
        want = (len(demands), sum(demands), sum(lost), 1 - sum(lost) / sum(demands), sum(x > 0 for x in lost), sum(x >= 0.01 for x in orders), sum(held) / len(held))
        assert found == pytest.approx(want)


def test_level_shifts_are_the_cheapest_split():
    rng = np.random.default_rng(5)

    def cost(values, cuts):
        edges = [0, *cuts, len(values)]
        runs = [values[a:b] for a, b in zip(edges, edges[1:])]
        return sum(abs(r - np.median(r)).sum() for r in runs) + len(cuts) * 2 * abs(np.diff(values)).mean() * np.log(len(values))

    for trial in range(40):
        values = np.repeat(rng.integers(0, 4 + trial, 4), 4).astype(float)[:rng.integers(6, 16)] + rng.integers(0, 3, 1)
        options = [c for n in range(5) for c in itertools.combinations(range(1, len(values)), n)
                   if min(np.diff([0, *c, len(values)])) >= 3]
        low = min(cost(values, c) for c in options)
        assert tuple(best_cuts(values, 3)) == min((c for c in options if cost(values, c) <= low + 1e-9), key=lambda c: (len(c), c))


def test_a_planted_shift_is_dated_and_steady_series_are_left_alone(spark):
    rows = [(1, 1, week(k), 100.0 + k % 3 + 80 * (k >= 30)) for k in range(60)] + [(1, 2, week(k), 5.0) for k in range(60)]
    rows += [(1, 3, week(k), float(k)) for k in range(25)] + [(1, 1, week(70), None)]
    assert [tuple(r) for r in level_shifts(spark.createDataFrame(rows, PANEL)).collect()] == [(1, 1, week(30), 101.0, 181.0, 30, 30)]


def test_drivers_that_never_change_have_no_correlation(spark, tmp_path):
    sales = [(s, 1, text(week(k)), 100.0 * s + k / 3, False) for s in (1, 2) for k in range(9)] + [(1, 2, text(week(0)), None, False)]
    features = [context(s, k, 30.0 * s + k / 7) for s in (1, 2) for k in range(9)]
    got = {(r.Dept, r.driver): (r.n, r.correlation) for r in monitoring.dept_driver_correlation(spark, write_exports(tmp_path, exports(spark, sales, features))).collect()}
    assert got[1, "Temperature"] == (18, pytest.approx(1.0)) and got[1, "CPI"] == got[1, "IsHoliday"] == (18, None)
    assert len(got) == 12 and all(got[2, d] == (0, None) for d in monitoring.DRIVERS)


def test_promotions_are_judged_against_other_stores_in_the_same_week(spark, tmp_path):
    stores = range(1, 7)  # every store doubles its sales; the promoted ones add a tenth
    sales = [(s, 1, text(week(k)), 100.0 * s * (1 if k < 52 else 2.2 if s > 3 else 2.0), False) for s in stores for k in (0, 1, 52, 53)]
    features = [context(s, k, markdown="5" if k >= 52 and s > 3 else None) for s in stores for k in (0, 1, 52, 53)]
    got = monitoring.promo_effect_by_dept(spark, write_exports(tmp_path, exports(spark, sales, features))).collect()
    assert [tuple(r) for r in got] == [(1, False, 2, 6, 6, pytest.approx(0.1))]


def test_exceptions_mark_peaks_that_return(spark, tmp_path):
    sales = [(1, 1, text(week(k)), 1000.0 if k in (40, 92, 95) else 100.0 + k % 5, False) for k in range(104)]
    got = monitoring.demand_exceptions(spark, write_exports(tmp_path, exports(spark, sales, []))).orderBy("Date").collect()
    assert [(r.Date, r.direction, r.is_recurring) for r in got] == [(week(40), "high", False), (week(92), "high", True), (week(95), "high", False)]


def test_shape_groups_are_tight_and_ignore_the_level(spark, tmp_path):
    peak = lambda s, day: 3.0 if day.month == 1 + 2 * (s % 6) else 1.0
    sales = [(s, 1, text(week(k)), s * peak(s, week(k)), False) for s in range(1, 25) for k in range(104)]
    rows = monitoring.demand_shape_groups(spark, write_exports(tmp_path, exports(spark, sales + [(50, 1, text(week(0)), 1.0, False)], []))).collect()
    assert len(rows) == 24 and len({(r.Store % 6, r.shape_group) for r in rows}) == 6 and {r.shape_group for r in rows} == set(range(1, 7))
    assert max(r.distance for r in rows) < 1e-6


def test_streamed_panel_equals_the_batch_panel_in_any_order(spark, tmp_path):
    t = [spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{n}.parquet")).where("Store % 3 = 0" if n != "stores" else "true") for n in ("dept_sales", "store_features", "stores")]
    late = [f.orderBy("Date").repartition(2) for f in t[:2]]
    landing = [str(tmp_path / n) for n in ("sales", "context")]
    update = lambda: update_panel(spark, landing[0], landing[1], t[2], str(tmp_path / "base"), files_per_batch=1)
    late[0].write.parquet(landing[0])
    late[1].where("Temperature > 60").write.parquet(landing[1])
    first = update()
    assert first.count() == first.select("Store", "Dept", "Date").distinct().count()
    late[1].where("not coalesce(Temperature > 60, false)").write.mode("append").parquet(landing[1])  # context after its sales weeks
    late[0].limit(500).write.mode("append").parquet(landing[0])  # resent rows
    panel = weekly_panel(t[0].union(late[0].limit(500)), t[1], t[2])
    got = update()
    assert_rows_match(got.drop("n_rows").collect(), panel.drop("n_rows").collect())
    assert got.selectExpr("sum(n_rows)").first()[0] == panel.selectExpr("sum(n_rows)").first()[0]
    assert update().count() == panel.count()
    assert not list((tmp_path / "base").glob("*/*checkpoint/state"))  # no week is held in a stream's memory
