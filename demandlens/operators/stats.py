"""Grouped descriptive statistics, moments and baseline comparisons.

Conventions (those of the usual data-frame statistics):

* ``count`` is the number of non-null values; the mean, standard deviation
  and quantiles are over those values;
* the standard deviation is the sample form, NULL below two values;
* a sum over no values is 0, not NULL;
* skewness and excess kurtosis are the bias-corrected sample estimators
  G1 and G2 (NULL below 3 and 4 values, 0 for constant input);
* quantiles are exact and interpolated unless ``approx=True``.

All basic statistics are partial aggregates, so a hot group is reduced on
the map side before any shuffle; quantiles use
:func:`demandlens.operators.quantiles.exact_quantiles`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.expressions import safe_ratio
from demandlens.operators.quantiles import exact_quantiles, join_by_keys, sketched_quantiles


def _stat(kind: str, x: Column) -> Column:
    if kind == "count":
        return F.count(x)
    if kind == "mean":
        return F.avg(x)
    if kind == "std":
        return F.stddev_samp(x)
    if kind == "sum":
        return F.coalesce(F.sum(x), F.lit(0.0))
    if kind == "min":
        return F.min(x)
    if kind == "max":
        return F.max(x)
    raise ValueError(f"unknown statistic {kind!r}")


def group_stats(df: DataFrame, x: str, by: Sequence[str] = (),
                stats: Mapping[str, str] | None = None,
                quantiles: Mapping[str, float] | None = None,
                approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Named statistics of ``x`` per group, plus named quantiles.

    ``stats`` maps output column -> one of count, mean, std, sum, min, max.
    ``quantiles`` maps output column -> probability. Every group present in
    ``df`` gets a row (a group without non-null values gets count 0 and NULL
    quantiles); with no ``by`` the result is one row.
    """
    by = list(by)
    stats = dict(stats or {})
    quantiles = dict(quantiles or {})
    xc = F.col(x)
    aggs = [_stat(kind, xc).alias(name) for name, kind in stats.items()]
    if quantiles and approx:  # one pass for both
        sketch, outs = sketched_quantiles(x, quantiles, accuracy)
        return df.groupBy(*by).agg(*aggs, *sketch).select(*by, *stats, *outs)
    base = df.groupBy(*by).agg(*aggs)
    return join_by_keys(base, exact_quantiles(df, x, quantiles, by), by) if quantiles else base


def series_stats(df: DataFrame, x: str, by: Sequence[str], stats: Mapping[str, str],
                 quantiles: Mapping[str, float]) -> DataFrame:
    """As :func:`group_stats`, for any number of groups that each hold one series.

    Each group is sorted by value in one task, and the wanted ranks are picked from there.
    Rows that are already dealt out by some of ``by`` are not shuffled again.
    """
    group = Window.partitionBy(*by)
    value = F.when(~F.isnan(x), F.col(x).cast("double"))
    rows = df.select(*by, x, value.alias("_v"))
    ranked = rows.select("*", (F.row_number().over(group.orderBy(F.col("_v").asc_nulls_last())) - 1).alias("_r"),
                         F.count("_v").over(group).alias("_n"))
    aggs, outs = [], []
    for i, (name, p) in enumerate(quantiles.items()):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [F.max(F.when(F.col("_r") == F.floor(pos), F.col("_v"))).alias(f"_low_{i}"),
                 F.max(F.when(F.col("_r") == F.ceil(pos), F.col("_v"))).alias(f"_high_{i}")]
        low, high = F.col(f"_low_{i}"), F.col(f"_high_{i}")
        outs.append(F.when(F.floor(pos) == F.ceil(pos), low).otherwise(low + (high - low) * (pos - F.floor(pos))).alias(name))
    found = ranked.groupBy(*by).agg(*[_stat(kind, F.col(x)).alias(name) for name, kind in stats.items()], F.max("_n").alias("_n"), *aggs)
    return found.select(*by, *stats, *outs)


def standard_stats(df: DataFrame, x: str, by: Sequence[str] = (),
                   count: str = "count", mean: str = "mean_sales",
                   median: str | None = "median_sales", std: str = "std_sales",
                   extra_quantiles: Mapping[str, float] | None = None,
                   approx: bool = False) -> DataFrame:
    """count, mean, median and sample std of ``x`` per group."""
    q = {median: 0.5} if median else {}
    q.update(extra_quantiles or {})
    out = group_stats(df, x, by, stats={count: "count", mean: "mean", std: "std"},
                      quantiles=q, approx=approx)
    cols = [*by, count, mean] + ([median] if median else []) + [std] + list(extra_quantiles or {})
    return out.select(*cols)


def corrected_moments(x: str, n: Column) -> tuple[Column, Column]:
    """Aggregate expressions for bias-corrected skewness G1 and kurtosis G2.

    Spark's ``skewness``/``kurtosis`` are the population forms g1 and g2:
    G1 = g1 * sqrt(n (n - 1)) / (n - 2),
    G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3)).
    """
    nd = n.cast("double")
    constant = F.min(x) == F.max(x)  # merged partial spreads of equal values are not exactly 0
    g1 = F.skewness(x)
    g2 = F.kurtosis(x)
    skew = (F.when(n < 3, F.lit(None).cast("double"))
            .when(constant, F.lit(0.0))
            .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)))
    kurt = (F.when(n < 4, F.lit(None).cast("double"))
            .when(constant, F.lit(0.0))
            .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3))))
    return skew, kurt


def uplift_vs_baseline(summary: DataFrame, flag: str, stat_to_uplift: Mapping[str, str],
                       partition: Sequence[str] = ()) -> DataFrame:
    """Relative change of each statistic against the ``flag = false`` row.

    ``stat_to_uplift`` maps a statistic column to its uplift column:
    ``stat / stat[flag is false] - 1``. The baseline row gets 0; the uplift is
    NULL when there is no baseline row or its statistic is 0 or NULL.
    ``summary`` holds one row per flag value (per ``partition``), so the
    window runs over a handful of rows.
    """
    w = Window.partitionBy(*partition)
    out = summary
    for stat, name in stat_to_uplift.items():
        base = F.max(F.when(F.col(flag) == F.lit(False), F.col(stat))).over(w)
        out = out.withColumn(name, safe_ratio(F.col(stat), base) - 1)
    return out



def share_of_total(df: DataFrame, x: str, name: str) -> DataFrame:
    """``x`` over the sum of ``x`` across all rows.

    The unpartitioned window gathers every row into one task, so this is for
    small summary tables only (one row per tier, type or bin).
    """
    return df.withColumn(name, safe_ratio(F.col(x), F.sum(x).over(Window.partitionBy())))
