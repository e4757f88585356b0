"""Small hand-built inputs with literal expected values for every rule the
analyses depend on: parsing, joins, duplicates, gaps, rates, quantiles,
moments, rolling means, markdowns, uplift, bins, cv, tiers, histograms, box
plots and sampling."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from demandlens.functions.expressions import coerce_decimal_text, parse_day_first_date
from demandlens.operators.prepare import build_retail
from demandlens.sources.schemas import RAW_SCHEMAS
from demandlens.operators.quantiles import exact_quantiles
from demandlens.operators.segmentation import (
    entity_stats,
    representative_pairs,
    stability_tiers,
)
from demandlens.operators.stats import corrected_moments
from demandlens.plans.demand import flag_uplift, markdown_uplift_by_kind, sign_rates_by_holiday, with_markdown_features
from demandlens.plans.quality import _duplicates, context_quality
from demandlens.plans.segments import dept_ranking, tier_summary

SALES_DDL = "Store bigint, Dept int, Date string, Weekly_Sales double, IsHoliday boolean"
FEATURES_DDL = ("Store bigint, Date string, Temperature double, Fuel_Price double, MarkDown1 string, "
                "MarkDown2 string, MarkDown3 string, MarkDown4 string, MarkDown5 string, CPI double, "
                "Unemployment double, IsHoliday boolean")
STORES_DDL = "Store bigint, Type string, Size int"


def values_df(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_day_first_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["05/02/2010", "5/2/2010", "31/02/2010",
                                               "2010-02-05", "05/02/10", "", None]], "d string")
    got = [r[0] for r in df.select(parse_day_first_date("d")).collect()]
    assert got == [date(2010, 2, 5), date(2010, 2, 5), None, None, None, None, None]


def test_markdown_coercion(spark):
    df = spark.createDataFrame([(s,) for s in ["2.5", "abc", "NaN", "1d", "1,000", "-3", "NA", ""]],
                               "t string")
    got = [r[0] for r in df.select(coerce_decimal_text("t")).collect()]
    assert got == [2.5, None, None, None, None, -3.0, None, None]


def test_iso_weeks(spark):
    df = spark.createDataFrame([(date(2010, 1, 1),), (date(2012, 12, 31),), (date(2021, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(F.weekofyear("d"), F.year("d")).collect()]
    assert got == [(53, 2010), (1, 2012), (53, 2021)]


def _features_row(store, day, holiday, md=(None,) * 5, temp=50.0):
    return (store, day, temp, 3.0, *md, 200.0, 7.0, holiday)


def test_unmatched_sale_and_join_fan_out(spark):
    sales = spark.createDataFrame([
        (1, 1, "05/02/2021", 10.0, False),   # context twice -> two rows
        (2, 1, "05/02/2021", 20.0, True),    # no context, no store -> NULLs
        (1, 2, "31/02/2021", 30.0, False),   # unparseable date -> left out
    ], SALES_DDL)
    features = spark.createDataFrame([
        _features_row(1, "05/02/2021", False), _features_row(1, "5/2/2021", False, temp=51.0),
        _features_row(2, "06/02/2021", True),
    ], FEATURES_DDL)
    stores = spark.createDataFrame([(1, "A", 1000)], STORES_DDL)
    merged = build_retail(sales, features, stores)
    rows = sorted((r.Store, r.Temperature, r.IsHoliday, r.Type) for r in merged.collect())
    assert rows == [(1, 50.0, False, "A"), (1, 51.0, False, "A"), (2, None, None, None)]
    assert len(merged.columns) == 16


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert _duplicates(df, ["a", "b"]).first()[0] == 1


def test_markdown_uplift_by_kind(spark, tmp_path):
    # Made-up exports of one store and department over four weeks.
    dates = ["5/2/2010", "12/2/2010", "19/2/2010", "26/2/2010"]
    sales = [(1, 1, d, v, False) for d, v in zip(dates, [10.0, 20.0, 30.0, 50.0])]
    no_md = [None] * 5
    markdowns = [no_md, ["5", None, None, None, None], ["2", None, "1", None, None],
                 [None, "0", None, None, None]]
    features = [(1, d, 20.0, 3.0, *md, 211.0, 8.0, False) for d, md in zip(dates, markdowns)]
    tables = {"dept_sales": sales, "store_features": features, "stores": [(1, "A", 100)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.markdown: r for r in markdown_uplift_by_kind(spark, str(tmp_path)).collect()}
    assert sorted(got) == ["MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5"]
    # The baseline is the weeks with no markdown above 0: 10 and 50.
    assert all((r.baseline_n, r.baseline_mean, r.baseline_median) == (2, 30.0, 30.0)
               for r in got.values())
    md1 = got["MarkDown1"]
    assert (md1.n, md1.mean_sales, md1.median_sales) == (2, 25.0, 25.0)
    assert math.isclose(md1.mean_uplift, 25.0 / 30.0 - 1)
    md3 = got["MarkDown3"]
    assert (md3.n, md3.mean_sales, md3.std_sales, md3.mean_uplift) == (1, 30.0, None, 0.0)
    # A zero amount is not active, and a kind never active still gets its row.
    for kind in ["MarkDown2", "MarkDown4", "MarkDown5"]:
        r = got[kind]
        assert (r.n, r.mean_sales, r.median_sales, r.mean_uplift) == (0, None, None, None)


def test_context_quality(spark):
    d0 = date(2021, 1, 1)
    w = [d0 + timedelta(7 * i) for i in range(4)]
    # Store 1: weeks 0-2 sold (two departments in week 0 with different flags),
    # context for weeks 0, 1 (twice) and 3. Store 2: context only.
    sales = spark.createDataFrame(
        [(1, 1, w[0], 1.0, True), (1, 2, w[0], 1.0, False), (1, 1, w[1], 1.0, False),
         (1, 1, w[2], 1.0, True)],
        "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday_sales boolean")
    features = spark.createDataFrame(
        [(1, w[0], True), (1, w[1], False), (1, w[1], False), (1, w[3], False), (2, w[0], False)],
        "Store bigint, Date date, IsHoliday boolean")
    got = {r.Store: tuple(r)[1:] for r in context_quality(sales, features).collect()}
    # sales_weeks, context_weeks, missing, duplicated, flag disagreements
    assert got == {1: (3, 3, 1, 1, 1), 2: (0, 1, 0, 0, 0)}


def sales_folder(spark, tmp_path, series):
    """Made-up exports of one store: per department, one sales value a week."""
    week = lambda k: (date(2010, 2, 5) + timedelta(weeks=k)).strftime("%d/%m/%Y")
    sales = [(1, dept, week(k), v, False) for dept, values in series.items() for k, v in enumerate(values)]
    features = [(1, week(k), 20.0, 3.0, *[None] * 5, 211.0, 8.0, False) for k in range(max(map(len, series.values())))]
    for name, rows in {"dept_sales": sales, "store_features": features, "stores": [(1, "A", 100)]}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_sign_rates_keep_nulls_in_denominator(spark, tmp_path):
    folder = sales_folder(spark, tmp_path, {1: [-1.0, 0.0, 5.0, None]})
    assert [tuple(r) for r in sign_rates_by_holiday(spark, folder).collect()] == [(False, 0.25, 0.25)]


def test_department_ranking_from_both_ends(spark, tmp_path):
    folder = sales_folder(spark, tmp_path, {1: [10.0, 30.0], 2: [5.0, 5.0], 3: [6.0, 8.0]})
    got = {(r.side, r["rank"]): r for r in dept_ranking(spark, folder, k=2).collect()}
    assert {key: r.Dept for key, r in got.items()} == {("top", 1): 1, ("top", 2): 3, ("bottom", 1): 2, ("bottom", 2): 3}
    first = got["top", 1]
    assert (first.dept_weeks, first.mean_sales, first.median_sales, first.total_sales) == (2, 20.0, 20.0, 40.0)
    assert first.std_sales == pytest.approx(200 ** 0.5) and first.cv_sales == pytest.approx(200 ** 0.5 / 20)


def test_tier_summary_of_literal_series(spark, tmp_path):
    folder = sales_folder(spark, tmp_path, {1: [10.0] * 12, 2: [10.0, 30.0] * 6, 3: [0.0, 40.0] * 6, 4: [99.0] * 11})
    got = {r.stability_tier: (r.pair_count, r.avg_mean_sales, r.total_sales, round(r.sales_share, 9)) for r in tier_summary(spark, folder).collect()}
    assert got == {"Stable": (1, 10.0, 120.0, 0.2), "Semi-Volatile": (1, 20.0, 240.0, 0.4), "Highly Volatile": (1, 20.0, 240.0, 0.4)}


def test_quantiles_interpolate(spark):
    q = exact_quantiles(values_df(spark, [1, 2, 3, 10]), "x",
                        {"a": 0.25, "b": 0.33, "c": 0.5, "d": 0.66}).first()
    assert [round(v, 6) for v in q] == [1.75, 1.99, 2.5, 2.98]


def test_moments(spark):
    df = values_df(spark, [1, 2, 3, 4, 100])
    skew, kurt = corrected_moments("x", F.count("x"))
    got = df.agg(F.stddev_samp("x"), skew, kurt).first()
    assert [round(v, 6) for v in got] == [43.617657, 2.232396, 4.986866]
    const = values_df(spark, [5, 5, 5, 5]).agg(F.stddev_samp("x"), skew, kurt).first()
    assert list(const) == [0.0, 0.0, 0.0]
    short = values_df(spark, [1, 2]).agg(skew, kurt).first()
    assert list(short) == [None, None]


def test_markdown_features(spark):
    df = spark.createDataFrame([
        (1, None, None, None, None, None),
        (2, 10.0, -10.0, None, None, None),
        (3, 3.0, 4.0, 0.0, None, None),
    ], "id int, MarkDown1 double, MarkDown2 double, MarkDown3 double, MarkDown4 double, MarkDown5 double")
    got = [(r.markdown_total, r.markdown_active_count, r.markdown_active_flag)
           for r in with_markdown_features(df).orderBy("id").collect()]
    assert got == [(0.0, 0, False), (0.0, 1, False), (7.0, 2, True)]


def test_uplift_against_false_group(spark):
    rows = [(False, 10.0), (False, 20.0), (False, 30.0), (True, 20.0), (True, 20.0), (True, 50.0)]
    df = spark.createDataFrame(rows, "IsHoliday boolean, Weekly_Sales double")
    got = {r.IsHoliday: (r.mean_uplift, r.median_uplift)
           for r in flag_uplift(df, "IsHoliday").collect()}
    assert got[False] == (0.0, 0.0)
    assert got[True][0] == pytest.approx(0.5) and got[True][1] == pytest.approx(0.0)
    only_true = flag_uplift(df.where("IsHoliday"), "IsHoliday").first()
    assert (only_true.mean_uplift, only_true.median_uplift) == (None, None)


def test_cv_rules(spark):
    rows = [(1, 5.0), (2, -1.0), (2, 1.0), (3, -1.0), (3, -3.0)]
    df = spark.createDataFrame(rows, "Store bigint, Weekly_Sales double")
    got = {r.Store: r.cv_sales for r in entity_stats(df, ["Store"]).collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == pytest.approx(-0.707107, abs=1e-6)


def test_tiers_cut_at_quantiles(spark):
    rows = [(i, 1, 12, 1.0, 1.0, 1.0, 1.0, cv) for i, cv in enumerate([-2.0, 0.1, 0.5, 1.0, None])]
    rows.append((9, 1, 11, 1.0, 1.0, 1.0, 1.0, 9.0))  # too short: dropped before the cuts
    pairs = spark.createDataFrame(rows, "Store bigint, Dept int, n_weeks bigint, mean_sales double, "
                                        "median_sales double, std_sales double, total_sales double, "
                                        "cv_sales double")
    tiers = stability_tiers(pairs, report_cuts=True).orderBy("Store").collect()
    assert [t.stability_tier for t in tiers] == [
        "Stable", "Semi-Volatile", "Highly Volatile", "Highly Volatile", "Unknown"]
    assert tiers[0].cut_low == pytest.approx(0.079) and tiers[0].cut_high == pytest.approx(0.492)


def test_representative_tie_takes_lowest_pair(spark):
    rows = [(2, 1, 10, 5.0, 1.0, 0.2, "q"), (1, 3, 10, 7.0, 1.0, 0.4, "q")]
    quads = spark.createDataFrame(rows, "Store bigint, Dept int, n_weeks bigint, mean_sales double, "
                                        "std_sales double, cv_sales double, quadrant string")
    best = representative_pairs(quads).first()
    assert (best.Store, best.Dept) == (1, 3)


def test_exact_quantiles_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        g = rng.choice(["a", "b", None])
        v = rng.choice([rng.gauss(0, 5), 1.0, 1.0, None])
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p77": 0.77, "p1": 1.0}
    got = {r.g: [r[k] for k in probs] for r in exact_quantiles(df, "v", probs, ["g"], num_blocks=5).collect()}
    for g in ["a", "b", None]:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for p, x in zip(probs.values(), got[g]):
            pos = p * (len(vals) - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert x == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_moments_of_equal_values_are_zero_over_several_partitions(spark):
    from demandlens.operators.stats import corrected_moments

    for value, n in ((3.3, 400), (12.34, 196)):
        df = spark.range(n, numPartitions=4).select(F.lit(value).alias("x"))
        assert tuple(df.agg(*corrected_moments("x", F.count("x"))).first()) == (0.0, 0.0)


def test_approximate_quantiles_follow_one_rule_for_every_group_size(spark):
    import numpy as np

    from demandlens.operators.quantiles import approx_quantiles

    sizes = [1, 2, 3, 100, 1000, 100_000]
    df = spark.createDataFrame([(n,) for n in sizes], "n long").select(
        "n", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select("n", (F.col("i") * F.col("i")).cast("double").alias("x"))
    probs = {"p1": 0.01, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    for row in approx_quantiles(df, "x", probs, ["n"]).collect():
        values = np.arange(1.0, row.n + 1) ** 2
        for name, p in probs.items():
            low, high = np.quantile(values, [max(p - 0.01, 0), min(p + 0.01, 1)])
            assert low <= row[name] <= high
