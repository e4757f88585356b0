"""Analyses whose result is not fixed: approximate quantiles must fall inside
their allowed rank band, and the scatter sample must have the right size,
contain only real rows and repeat exactly."""

from __future__ import annotations

import os

import pytest

from sql_checks import duck_for, data_dir
from demandlens.plans import demand, segments
from demandlens.plans.inputs import with_merged

TOL = 0.01


def _folder():
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")


def _band(con, sql_values: str, p: float, group: str | None = None):
    lo, hi = max(0.0, p - TOL), min(1.0, p + TOL)
    by = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    q = with_merged(f"SELECT {by}quantile_cont(v, {lo}) AS lo, quantile_cont(v, {hi}) AS hi "
                    f"FROM ({sql_values}) WHERE v IS NOT NULL {grp}")
    rows = con.execute(q).fetchall()
    return {tuple(r[:-2]): (r[-2], r[-1]) for r in rows}


def _inside(x, band, eps=1e-9):
    lo, hi = band
    return lo - eps * max(1, abs(lo)) <= x <= hi + eps * max(1, abs(hi))


def test_target_profile_approx_within_band(spark):
    folder = _folder()
    con = duck_for(folder)
    got = demand.target_profile_approx(spark, folder).first()
    exact = demand.target_profile(spark, folder).first()
    for name, p in demand.PROFILE_QUANTILES.items():
        band = _band(con, "SELECT Weekly_Sales AS v FROM merged", p)[()]
        assert _inside(got[name], band), (name, got[name], band)
    for name in ("count", "mean", "std", "min", "max", "skewness", "kurtosis"):
        assert got[name] == pytest.approx(exact[name], rel=1e-9)


def test_holiday_uplift_approx_within_band(spark):
    folder = _folder()
    con = duck_for(folder)
    rows = demand.holiday_uplift_approx(spark, folder).collect()
    for col, p in (("median_sales", 0.5), ("q25", 0.25), ("q75", 0.75)):
        bands = _band(con, "SELECT IsHoliday, Weekly_Sales AS v FROM merged WHERE IsHoliday IS NOT NULL",
                      p, "IsHoliday")
        for r in rows:
            assert _inside(r[col], bands[(r.IsHoliday,)]), (col, r)
    base = {r.IsHoliday: r for r in rows}[False]
    for r in rows:
        assert r.median_uplift == pytest.approx(r.median_sales / base.median_sales - 1)


def test_pair_stats_approx_within_band(spark):
    folder = _folder()
    con = duck_for(folder)
    bands = _band(con, "SELECT Store, Dept, Weekly_Sales AS v FROM merged", 0.5, "Store, Dept")
    for r in segments.pair_stats_approx(spark, folder).collect():
        if r.median_sales is None:
            assert (r.Store, r.Dept) not in bands or bands[(r.Store, r.Dept)][0] is None
        else:
            assert _inside(r.median_sales, bands[(r.Store, r.Dept)]), r


def test_stability_tiers_approx_consistent(spark):
    folder = _folder()
    rows = segments.stability_tiers_approx(spark, folder).collect()
    cuts = {(r.cut_low, r.cut_high) for r in rows}
    assert len(cuts) == 1
    low, high = cuts.pop()
    cvs = sorted(r.cv_sales for r in rows if r.cv_sales is not None)

    def q(p):
        pos = p * (len(cvs) - 1)
        i = int(pos)
        j = min(i + 1, len(cvs) - 1)
        return cvs[i] + (cvs[j] - cvs[i]) * (pos - i)

    assert q(0.32) - 1e-9 <= low <= q(0.34) + 1e-9
    assert q(0.65) - 1e-9 <= high <= q(0.67) + 1e-9
    for r in rows:
        want = ("Unknown" if r.cv_sales is None else "Stable" if r.cv_sales <= low
                else "Semi-Volatile" if r.cv_sales <= high else "Highly Volatile")
        assert r.stability_tier == want
