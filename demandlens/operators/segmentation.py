"""Volatility segmentation of store, department and store-department series.

The per-pair statistics are the only fact-sized aggregation; everything else
runs on the pair table (one row per series). Thresholds are quantiles of the
values they classify, so callers should materialize the pair table once
(:func:`materialize`) and derive thresholds and labels from that one copy;
otherwise a last-bit difference between two evaluations of a floating sum can
move a pair across a cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.expressions import bucket_cv, safe_ratio, threshold_label
from demandlens.operators.quantiles import (
    approx_quantiles,
    attach_row,
    exact_quantiles,
    join_by_keys,
)
from demandlens.operators.stats import group_stats, series_stats, share_of_total
from demandlens.session import fresh_dir

PAIR = ["Store", "Dept"]
TIER_ORDER = ["Stable", "Semi-Volatile", "Highly Volatile"]
QUADRANT_SEP = " × "


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage, and every later use sees identical values. The copy is Parquet, so each use
    reads only its columns.
    """
    path = fresh_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entity_stats(df: DataFrame, keys: Sequence[str], x: str = "Weekly_Sales",
                 count: str = "n_weeks", mean: str = "mean_sales",
                 median: str | None = "median_sales", std: str = "std_sales",
                 total: str | None = "total_sales", cv: str = "cv_sales",
                 approx_median: bool = False) -> DataFrame:
    """Level and volatility of ``x`` per entity (rows with NULL keys dropped).

    count of non-null values, mean, median, sample std, total (0 when there is
    none) and ``cv = std / mean`` (NULL when the mean is 0 or either is NULL;
    negative for a negative mean).
    """
    keys = list(keys)
    rows = df.where(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        rows = rows.where(F.col(k).isNotNull())
    stats = {count: "count", mean: "mean", std: "std"}
    if total:
        stats[total] = "sum"
    q = {median: 0.5} if median else {}
    if set(PAIR) <= set(keys) and q and not approx_median:
        out = series_stats(rows, x, keys, stats, q)
    else:
        out = group_stats(rows, x, keys, stats=stats, quantiles=q, approx=approx_median)
    out = out.withColumn(cv, safe_ratio(F.col(std), F.col(mean)))
    cols = [*keys, count, mean] + ([median] if median else []) + [std]
    cols += ([total] if total else []) + [cv]
    return out.select(*cols)


def pair_stats(merged: DataFrame, approx_median: bool = False) -> DataFrame:
    """Per (Store, Dept): n_weeks, mean, median, std, total and cv of sales."""
    return entity_stats(merged, PAIR, approx_median=approx_median)


def pair_quadrants(pairs: DataFrame, p: float = 0.75) -> DataFrame:
    """Volume and stability buckets of every pair, and their quadrant.

    Cuts are the ``p`` quantiles of mean_sales and cv_sales over all pairs; a
    value at or above its cut is "High volume" / "Volatile", anything else
    (NULL included) "Low/Medium volume" / "Stable/Moderate".
    """
    cuts = attach_row(
        exact_quantiles(pairs, "mean_sales", {"_vol_thresh": p}),
        exact_quantiles(pairs, "cv_sales", {"_stab_thresh": p}))
    out = attach_row(pairs, cuts, ["_vol_thresh", "_stab_thresh"])
    out = out.withColumn("volume_bucket", threshold_label(
        "mean_sales", F.col("_vol_thresh"), "High volume", "Low/Medium volume"))
    out = out.withColumn("stability_bucket", threshold_label(
        "cv_sales", F.col("_stab_thresh"), "Volatile", "Stable/Moderate"))
    out = out.withColumn("quadrant", F.concat_ws(
        QUADRANT_SEP, F.col("volume_bucket"), F.col("stability_bucket")))
    return out.drop("_vol_thresh", "_stab_thresh")


def _round_significant(x: Column, digits: int = 9) -> Column:
    """``x`` rounded to ``digits`` significant digits (via scientific text)."""
    return F.when(x.isNotNull(), F.format_string(f"%.{digits - 1}e", x).cast("double"))


def representative_pairs(quadrants: DataFrame) -> DataFrame:
    """Per quadrant, the pair nearest to the quadrant's median mean and cv.

    Distance is |mean - median mean| + |cv - median cv| rounded to nine
    significant digits; NULL distances lose; ties go to the lowest
    (Store, Dept). The pick is a ``min`` over a struct, so a quadrant with
    millions of pairs is reduced by partial aggregation, not sorted in one
    task.
    """
    scored = join_by_keys(
        quadrants,
        exact_quantiles(quadrants, "mean_sales", {"target_mean": 0.5}, ["quadrant"]),
        ["quadrant"], how="left")
    scored = join_by_keys(
        scored,
        exact_quantiles(quadrants, "cv_sales", {"target_cv": 0.5}, ["quadrant"]),
        ["quadrant"], how="left")
    dist = (F.abs(F.col("mean_sales") - F.col("target_mean"))
            + F.abs(F.col("cv_sales") - F.col("target_cv")))
    scored = scored.withColumn("_d", _round_significant(dist))
    best = scored.groupBy("quadrant").agg(F.min(F.struct(
        F.col("_d").isNull().alias("_null"), F.col("_d"), F.col("Store"), F.col("Dept"),
        F.col("n_weeks"), F.col("mean_sales"), F.col("std_sales"), F.col("cv_sales"))).alias("_b"))
    return best.select("_b.Store", "_b.Dept", "_b.n_weeks", "_b.mean_sales", "_b.std_sales",
                       "_b.cv_sales", "quadrant")


def stability_tiers(pairs: DataFrame, min_weeks: int = 12, cuts: tuple[float, float] = (0.33, 0.66),
                    cv: str = "signed", approx: bool = False, accuracy: int = 10000,
                    report_cuts: bool = False) -> DataFrame:
    """Three volatility tiers over pairs with at least ``min_weeks`` weeks.

    Short series are dropped first; the tiers cut the cv at its ``cuts``
    quantiles over the remaining pairs: Stable (<= low cut), Semi-Volatile
    (<= high cut), Highly Volatile, and Unknown for a NULL cv.

    ``cv``: ``signed`` keeps the sign (a negative mean looks stable), ``abs``
    uses |cv|, ``positive_mean`` keeps only pairs with a positive mean.
    ``approx`` finds the cuts with a sketch; ``report_cuts`` adds them as
    ``cut_low`` and ``cut_high``.
    """
    eligible = pairs.where(F.col("n_weeks") >= min_weeks)
    if cv == "abs":
        eligible = eligible.withColumn("cv_sales", F.abs("cv_sales"))
    elif cv == "positive_mean":
        eligible = eligible.where(F.col("mean_sales") > 0)
    elif cv != "signed":
        raise ValueError(f"unknown cv mode {cv!r}")
    probs = {"cut_low": cuts[0], "cut_high": cuts[1]}
    if approx:
        q = approx_quantiles(eligible, "cv_sales", probs, accuracy=accuracy)
    else:
        q = exact_quantiles(eligible, "cv_sales", probs)
    out = attach_row(eligible, q, ["cut_low", "cut_high"])
    out = out.withColumn("stability_tier", bucket_cv("cv_sales", F.col("cut_low"), F.col("cut_high")))
    if not report_cuts:
        out = out.drop("cut_low", "cut_high")
    return out


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Pairs, average cv, average mean, revenue and revenue share per tier."""
    summary = tiers.groupBy("stability_tier").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.avg("cv_sales").alias("avg_cv"),
        F.avg("mean_sales").alias("avg_mean_sales"),
        F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales"))
    return share_of_total(summary, "total_sales", "sales_share").select(
        "stability_tier", F.col("pair_count").cast("long").alias("pair_count"),
        "avg_cv", "avg_mean_sales", "total_sales", "sales_share")


def tier_chart_table(summary: DataFrame) -> DataFrame:
    """The three named tiers in fixed order; absent tiers get NULLs."""
    spark = summary.sparkSession
    labels = spark.createDataFrame(
        [(i + 1, t) for i, t in enumerate(TIER_ORDER)], "position int, stability_tier string")
    return (labels.join(summary.select("stability_tier", "pair_count", "total_sales"),
                        on="stability_tier", how="left")
            .select("position", "stability_tier", "pair_count", "total_sales"))


def high_impact_risk(tiers: DataFrame, p: float = 0.75, k: int = 15) -> DataFrame:
    """Highly Volatile pairs with mean_sales at or above the ``p`` quantile
    of all tiered pairs, by mean then cv descending, first ``k``, ranked."""
    cut = exact_quantiles(tiers, "mean_sales", {"_vol_thresh": p})
    flagged = attach_row(tiers, cut, ["_vol_thresh"])
    chosen = flagged.where((F.col("stability_tier") == "Highly Volatile")
                           & (F.col("mean_sales") >= F.col("_vol_thresh")))
    order = [F.col("mean_sales").desc_nulls_last(), F.col("cv_sales").desc_nulls_last(),
             F.col("Store").asc(), F.col("Dept").asc()]
    return ranked_top(chosen, order, k).select(
        "rank", "Store", "Dept", "n_weeks", "mean_sales", "std_sales", "cv_sales",
        "total_sales", "stability_tier")


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a distributed top-k; the rank is numbered on
    the at most ``k`` surviving rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def two_sided(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], k: int,
              first: str, last: str) -> DataFrame:
    """Top ``k`` in ``order`` (side ``first``) and in ``reverse`` (side
    ``last``), each with a 1-based rank."""
    a = ranked_top(df, order, k).withColumn("side", F.lit(first))
    b = ranked_top(df, reverse, k).withColumn("side", F.lit(last))
    return a.unionByName(b)
