"""Demand analyses of the merged weekly table: the sales profile, trend,
seasonality, holiday and promotion uplift, store formats and store sizes.

Quantiles are exact (distributed selection) unless the name says
``approx``; all other statistics are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.expressions import markdown_active_count, markdown_total, safe_ratio
from demandlens.operators.distribution import bin_frame, quantile_bins
from demandlens.operators.quantiles import approx_quantiles, attach_row, exact_quantiles
from demandlens.operators.segmentation import materialize
from demandlens.operators.stats import corrected_moments, standard_stats, uplift_vs_baseline
from demandlens.operators.timeseries import rolling_mean
from demandlens.plans.inputs import merged_rows, merged_stores, with_merged
from demandlens.sources.schemas import MARKDOWN_COLUMNS

X = "Weekly_Sales"

# Group label of the rows without any active markdown.
BASELINE_TAG = "none"

PROFILE_QUANTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5,
                     "p75": 0.75, "p95": 0.95, "p99": 0.99}


def sales_profile(merged: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean, std, min, percentiles, max, skewness and kurtosis of sales."""
    vals = merged.select(X).where(F.col(X).isNotNull())
    n = F.count(X)
    skew, kurt = corrected_moments(X, n)
    base = vals.agg(n.cast("long").alias("count"), F.avg(X).alias("mean"),
                    F.stddev_samp(X).alias("std"), F.min(X).alias("min"), F.max(X).alias("max"),
                    skew.alias("skewness"), kurt.alias("kurtosis"))
    q = (approx_quantiles(vals, X, PROFILE_QUANTILES) if approx
         else exact_quantiles(vals, X, PROFILE_QUANTILES))
    out = attach_row(base, q)
    return out.select("count", "mean", "std", "min", *PROFILE_QUANTILES, "max",
                      "skewness", "kurtosis")


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distribution profile of weekly sales with exact percentiles."""
    return sales_profile(merged_rows(spark, data_dir, with_stores=False))


def target_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales profile with sketch-based percentiles for huge inputs."""
    return sales_profile(merged_rows(spark, data_dir, with_stores=False), approx=True)


def sign_rates_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of negative and of zero sales rows in holiday and other weeks."""
    merged = merged_rows(spark, data_dir, with_stores=False).where(F.col("IsHoliday").isNotNull())
    x = F.col(X)
    rows = F.count(F.lit(1))
    return merged.groupBy("IsHoliday").agg(
        (F.count_if(x < 0) / rows).alias("negative_rate"),
        (F.count_if(x == 0) / rows).alias("zero_rate"))


def weekly_totals(merged: DataFrame) -> DataFrame:
    """Total sales per Date (0 when all are NULL): at most one row per week."""
    return merged.where(F.col("Date").isNotNull()).groupBy("Date").agg(
        F.coalesce(F.sum(X), F.lit(0.0)).alias(X))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals with trailing 4- and 8-date means.

    The windows run over the weekly totals (one row per calendar week), never
    over fact rows.
    """
    totals = weekly_totals(merged_rows(spark, data_dir, with_stores=False))
    out = rolling_mean(totals, "Date", X, 4, "roll_4w")
    out = rolling_mean(out, "Date", X, 8, "roll_8w")
    return out.select("Date", X, "roll_4w", "roll_8w")


def seasonality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row-level weekly sales per ISO week number."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    return (merged.groupBy(F.weekofyear("Date").cast("int").alias("weekofyear"))
            .agg(F.avg(X).alias("mean_sales")))


def seasonality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row-level weekly sales per calendar month."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    return (merged.groupBy(F.month("Date").cast("int").alias("month"))
            .agg(F.avg(X).alias("mean_sales")))


def flag_uplift(rows: DataFrame, flag: str, quartiles: bool = True, approx: bool = False,
                count: str = "count", partition: tuple[str, ...] = ()) -> DataFrame:
    """Sales statistics per flag value with mean and median uplift over the
    ``flag = false`` group (rows with a NULL flag are dropped)."""
    kept = rows.where(F.col(flag).isNotNull())
    extra = {"q25": 0.25, "q75": 0.75} if quartiles else {}
    stats = standard_stats(kept, X, [*partition, flag], count=count,
                           extra_quantiles=extra, approx=approx)
    stats = uplift_vs_baseline(stats, flag, {"mean_sales": "mean_uplift",
                                             "median_sales": "median_uplift"},
                               partition=partition)
    return stats


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales statistics in holiday and other weeks, with uplift."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    return flag_uplift(merged, "IsHoliday").select(
        "IsHoliday", F.col("count").cast("long").alias("count"), "mean_sales", "median_sales",
        "std_sales", "q25", "q75", "mean_uplift", "median_uplift")


def holiday_uplift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As holiday_uplift, with sketch-based medians and quartiles."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    return flag_uplift(merged, "IsHoliday", approx=True).select(
        "IsHoliday", F.col("count").cast("long").alias("count"), "mean_sales", "median_sales",
        "std_sales", "q25", "q75", "mean_uplift", "median_uplift")


def holiday_delta_rows(merged: DataFrame) -> DataFrame:
    """Holiday rows minus the median sales of all non-holiday rows."""
    baseline = exact_quantiles(merged.where(F.col("IsHoliday") == F.lit(False)), X,
                               {"baseline": 0.5})
    holiday = merged.where(F.col("IsHoliday") == F.lit(True)).select("Store", "Dept", "Date", X)
    out = attach_row(holiday, baseline, ["baseline"])
    return out.withColumn("delta", F.col(X) - F.col("baseline"))


def holiday_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holiday-week row's sales minus the non-holiday median."""
    return holiday_delta_rows(merged_rows(spark, data_dir, with_stores=False))


def with_markdown_features(merged: DataFrame) -> DataFrame:
    """Adds markdown_total, markdown_active_count and markdown_active_flag."""
    total = markdown_total(MARKDOWN_COLUMNS)
    return (merged.withColumn("markdown_total", total)
            .withColumn("markdown_active_count", markdown_active_count(MARKDOWN_COLUMNS).cast("int"))
            .withColumn("markdown_active_flag", F.col("markdown_total") > 0))


def markdown_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged row: markdown total, active kinds and promotion flag."""
    merged = with_markdown_features(merged_rows(spark, data_dir, with_stores=False))
    return merged.select("Store", "Dept", "Date", X, "markdown_total",
                         "markdown_active_count", "markdown_active_flag")


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales statistics with and without an active promotion, with uplift."""
    merged = with_markdown_features(merged_rows(spark, data_dir, with_stores=False))
    return flag_uplift(merged, "markdown_active_flag", quartiles=False).select(
        "markdown_active_flag", F.col("count").cast("long").alias("count"), "mean_sales",
        "median_sales", "std_sales", "mean_uplift", "median_uplift")


def markdown_uplift_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales statistics in weeks where each markdown kind is active, against
    weeks with no promotion at all; one row per kind, MarkDown1..MarkDown5.

    A kind is active when its amount is above 0; the baseline is the rows
    without any active kind. Each merged row is emitted once per active
    kind, or once as baseline, so a single grouped pass over at most five
    copies of the promoted rows computes all six groups; the one-row baseline
    is then attached to every kind.
    """
    merged = with_markdown_features(merged_rows(spark, data_dir, with_stores=False))
    tags = [F.when(F.col(c) > 0, F.lit(c)) for c in MARKDOWN_COLUMNS]
    tags.append(F.when(F.col("markdown_active_count") == 0, F.lit(BASELINE_TAG)))
    tagged = (merged.select(X, F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull()))
                            .alias("markdown")))
    stats = standard_stats(tagged, X, ["markdown"], count="n")
    base = stats.where(F.col("markdown") == BASELINE_TAG).select(
        F.col("n").alias("baseline_n"), F.col("mean_sales").alias("baseline_mean"),
        F.col("median_sales").alias("baseline_median"))
    kinds = stats.sparkSession.createDataFrame([(c,) for c in MARKDOWN_COLUMNS], "markdown string")
    # At most five kind rows meet at most six statistics rows.
    out = attach_row(kinds.join(F.broadcast(stats), on="markdown", how="left"), base)
    return out.select(
        "markdown", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean_sales",
        "median_sales", "std_sales",
        F.coalesce(F.col("baseline_n"), F.lit(0)).cast("long").alias("baseline_n"),
        "baseline_mean", "baseline_median",
        (safe_ratio(F.col("mean_sales"), F.col("baseline_mean")) - 1).alias("mean_uplift"),
        (safe_ratio(F.col("median_sales"), F.col("baseline_median")) - 1).alias("median_uplift"))


def promotion_holiday_uplift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both uplift drivers in one table: (driver, flag) statistics.

    One scan: each merged row is emitted once per driver with that driver's
    flag, then one grouped aggregate computes both drivers.
    """
    merged = with_markdown_features(merged_rows(spark, data_dir, with_stores=False))
    rows = merged.select(X, F.explode(F.array(
        F.struct(F.lit("holiday").alias("driver"), F.col("IsHoliday").alias("flag")),
        F.struct(F.lit("promotion").alias("driver"), F.col("markdown_active_flag").alias("flag")),
    )).alias("_d")).select("_d.driver", "_d.flag", X)
    out = flag_uplift(rows, "flag", quartiles=False, count="n", partition=("driver",))
    return out.select("driver", "flag", F.col("n").cast("long").alias("n"), "mean_sales",
                      "median_sales", "std_sales", "mean_uplift", "median_uplift")


def store_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales statistics per store format, ranked by mean sales."""
    merged = merged_rows(spark, data_dir).where(F.col("Type").isNotNull())
    stats = standard_stats(merged, X, ["Type"])
    order = Window.orderBy(F.col("mean_sales").desc_nulls_last(), F.col("Type").asc())
    return stats.select("Type", F.col("count").cast("long").alias("count"), "mean_sales",
                        "median_sales", "std_sales",
                        F.row_number().over(order).cast("int").alias("rank"))


def size_bins(stores: DataFrame, q: int = 5) -> tuple[DataFrame, DataFrame]:
    """Equal-frequency size bins over a ``Store, Size`` table and the edges.

    The store table is saved once to the checkpoint folder, so the range
    sampling, the edge lookup and the binning all read that small copy
    instead of recomputing it from the sales rows.
    """
    return quantile_bins(materialize(stores), "Size", q)


def store_size_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store with its size, its size quintile bin and the bin edges."""
    binned, _ = size_bins(merged_stores(spark, data_dir))
    return binned.select("Store", "Size", "bin", F.col("lower").cast("double"),
                         F.col("upper").cast("double"))


def size_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales statistics per store size bin, empty bins included.

    The three columns it needs of the merged rows are saved once; the stores, the bins, the statistics and the
    medians all read that copy.
    """
    merged = materialize(merged_rows(spark, data_dir).select("Store", "Size", X).where(F.col("Store").isNotNull() & F.col("Size").isNotNull()))
    binned, edges = size_bins(merged.select("Store", "Size").distinct())
    rows = merged.join(binned.select("Store", "bin"), on="Store", how="inner")
    stats = standard_stats(rows, X, ["bin"])
    frame = bin_frame(edges)
    out = frame.join(stats, on="bin", how="left")
    return out.select("bin", F.col("lower").cast("double"), F.col("upper").cast("double"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean_sales", "median_sales", "std_sales")


# ----------------------------------------------------- the same results in SQL

TARGET_PROFILE_SQL = with_merged("""
SELECT CAST(count(Weekly_Sales) AS BIGINT) AS count, avg(Weekly_Sales) AS mean,
       stddev_samp(Weekly_Sales) AS std, min(Weekly_Sales) AS min,
       quantile_cont(Weekly_Sales, 0.01) AS p01, quantile_cont(Weekly_Sales, 0.05) AS p05,
       quantile_cont(Weekly_Sales, 0.25) AS p25, quantile_cont(Weekly_Sales, 0.5) AS p50,
       quantile_cont(Weekly_Sales, 0.75) AS p75, quantile_cont(Weekly_Sales, 0.95) AS p95,
       quantile_cont(Weekly_Sales, 0.99) AS p99, max(Weekly_Sales) AS max,
       CASE WHEN count(Weekly_Sales) >= 3 AND var_pop(Weekly_Sales) = 0 THEN 0.0
            ELSE skewness(Weekly_Sales) END AS skewness,
       CASE WHEN count(Weekly_Sales) >= 4 AND var_pop(Weekly_Sales) = 0 THEN 0.0
            ELSE kurtosis(Weekly_Sales) END AS kurtosis
FROM merged WHERE Weekly_Sales IS NOT NULL""")

SIGN_RATES_BY_HOLIDAY_SQL = with_merged("""
SELECT IsHoliday,
       count(*) FILTER (WHERE Weekly_Sales < 0) / count(*) AS negative_rate,
       count(*) FILTER (WHERE Weekly_Sales = 0) / count(*) AS zero_rate
FROM merged WHERE IsHoliday IS NOT NULL GROUP BY IsHoliday""")

WEEKLY_TREND_SQL = with_merged("""
SELECT Date, Weekly_Sales,
       avg(Weekly_Sales) OVER (ORDER BY Date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS roll_4w,
       avg(Weekly_Sales) OVER (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS roll_8w
FROM (SELECT Date, coalesce(sum(Weekly_Sales), 0.0) AS Weekly_Sales FROM merged GROUP BY Date)""")

SEASONALITY_BY_WEEK_SQL = with_merged("""
SELECT CAST(weekofyear(Date) AS INTEGER) AS weekofyear, avg(Weekly_Sales) AS mean_sales
FROM merged GROUP BY 1""")

SEASONALITY_BY_MONTH_SQL = with_merged("""
SELECT CAST(month(Date) AS INTEGER) AS month, avg(Weekly_Sales) AS mean_sales
FROM merged GROUP BY 1""")

_UPLIFT_TEMPLATE = """
SELECT {flag}, count, mean_sales, median_sales, std_sales{quart},
       mean_sales / nullif(max(CASE WHEN NOT {flag} THEN mean_sales END) OVER (), 0) - 1 AS mean_uplift,
       median_sales / nullif(max(CASE WHEN NOT {flag} THEN median_sales END) OVER (), 0) - 1
         AS median_uplift
FROM (
  SELECT {flag}, CAST(count(Weekly_Sales) AS BIGINT) AS count, avg(Weekly_Sales) AS mean_sales,
         quantile_cont(Weekly_Sales, 0.5) AS median_sales, stddev_samp(Weekly_Sales) AS std_sales
         {quart_agg}
  FROM {source} WHERE {flag} IS NOT NULL GROUP BY {flag})"""

HOLIDAY_UPLIFT_SQL = with_merged(_UPLIFT_TEMPLATE.format(
    flag="IsHoliday", quart=", q25, q75", source="merged",
    quart_agg=", quantile_cont(Weekly_Sales, 0.25) AS q25, quantile_cont(Weekly_Sales, 0.75) AS q75"))

_PROMO_CTE = """
promo AS (
  SELECT *, coalesce(MarkDown1, 0) + coalesce(MarkDown2, 0) + coalesce(MarkDown3, 0)
            + coalesce(MarkDown4, 0) + coalesce(MarkDown5, 0) AS markdown_total
  FROM merged
),
promo_rows AS (
  SELECT *, markdown_total > 0 AS markdown_active_flag,
         CAST((coalesce(MarkDown1, 0) > 0)::INT + (coalesce(MarkDown2, 0) > 0)::INT
              + (coalesce(MarkDown3, 0) > 0)::INT + (coalesce(MarkDown4, 0) > 0)::INT
              + (coalesce(MarkDown5, 0) > 0)::INT AS INTEGER) AS markdown_active_count
  FROM promo
)"""

PROMO_UPLIFT_SQL = with_merged(_UPLIFT_TEMPLATE.format(
    flag="markdown_active_flag", quart="", source="promo_rows", quart_agg=""), _PROMO_CTE)

HOLIDAY_DELTA_SQL = with_merged("""
SELECT Store, Dept, Date, Weekly_Sales, b.baseline, Weekly_Sales - b.baseline AS delta
FROM merged,
     (SELECT quantile_cont(Weekly_Sales, 0.5) AS baseline FROM merged WHERE NOT IsHoliday) b
WHERE IsHoliday""")

MARKDOWN_FEATURES_SQL = with_merged("""
SELECT Store, Dept, Date, Weekly_Sales, markdown_total, markdown_active_count, markdown_active_flag
FROM promo_rows""", _PROMO_CTE)

MARKDOWN_UPLIFT_BY_KIND_SQL = with_merged("""
SELECT k.markdown, coalesce(s.n, 0) AS n, s.mean_sales, s.median_sales, s.std_sales,
       coalesce(b.n, 0) AS baseline_n, b.mean_sales AS baseline_mean,
       b.median_sales AS baseline_median,
       s.mean_sales / nullif(b.mean_sales, 0) - 1 AS mean_uplift,
       s.median_sales / nullif(b.median_sales, 0) - 1 AS median_uplift
FROM (VALUES ('MarkDown1'), ('MarkDown2'), ('MarkDown3'), ('MarkDown4'), ('MarkDown5')) k(markdown)
LEFT JOIN stats s ON s.markdown = k.markdown
LEFT JOIN (SELECT * FROM stats WHERE markdown = 'none') b ON TRUE""", _PROMO_CTE + """,
tagged AS (
  SELECT 'MarkDown1' AS markdown, Weekly_Sales FROM promo_rows WHERE MarkDown1 > 0
  UNION ALL
  SELECT 'MarkDown2' AS markdown, Weekly_Sales FROM promo_rows WHERE MarkDown2 > 0
  UNION ALL
  SELECT 'MarkDown3' AS markdown, Weekly_Sales FROM promo_rows WHERE MarkDown3 > 0
  UNION ALL
  SELECT 'MarkDown4' AS markdown, Weekly_Sales FROM promo_rows WHERE MarkDown4 > 0
  UNION ALL
  SELECT 'MarkDown5' AS markdown, Weekly_Sales FROM promo_rows WHERE MarkDown5 > 0
  UNION ALL
  SELECT 'none', Weekly_Sales FROM promo_rows WHERE markdown_active_count = 0
),
stats AS (
  SELECT markdown, CAST(count(Weekly_Sales) AS BIGINT) AS n, avg(Weekly_Sales) AS mean_sales,
         quantile_cont(Weekly_Sales, 0.5) AS median_sales, stddev_samp(Weekly_Sales) AS std_sales
  FROM tagged GROUP BY markdown
)""")

PROMOTION_HOLIDAY_UPLIFT_REPORT_SQL = with_merged("""
SELECT driver, flag, n, mean_sales, median_sales, std_sales,
       mean_sales / nullif(max(CASE WHEN NOT flag THEN mean_sales END)
                           OVER (PARTITION BY driver), 0) - 1 AS mean_uplift,
       median_sales / nullif(max(CASE WHEN NOT flag THEN median_sales END)
                             OVER (PARTITION BY driver), 0) - 1 AS median_uplift
FROM (
  SELECT driver, flag, CAST(count(Weekly_Sales) AS BIGINT) AS n, avg(Weekly_Sales) AS mean_sales,
         quantile_cont(Weekly_Sales, 0.5) AS median_sales, stddev_samp(Weekly_Sales) AS std_sales
  FROM (SELECT 'holiday' AS driver, IsHoliday AS flag, Weekly_Sales FROM promo_rows
        UNION ALL
        SELECT 'promotion', markdown_active_flag, Weekly_Sales FROM promo_rows)
  WHERE flag IS NOT NULL GROUP BY driver, flag)""", _PROMO_CTE)

STORE_TYPE_SUMMARY_SQL = with_merged("""
SELECT Type, count, mean_sales, median_sales, std_sales,
       CAST(row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, Type) AS INTEGER) AS rank
FROM (SELECT Type, CAST(count(Weekly_Sales) AS BIGINT) AS count, avg(Weekly_Sales) AS mean_sales,
             quantile_cont(Weekly_Sales, 0.5) AS median_sales, stddev_samp(Weekly_Sales) AS std_sales
      FROM merged WHERE Type IS NOT NULL GROUP BY Type)""")

_SIZE_BINS_CTE = """
size_pairs AS (
  SELECT DISTINCT Store, Size FROM merged WHERE Store IS NOT NULL AND Size IS NOT NULL
),
size_edges AS (
  SELECT list_sort(list_distinct(quantile_cont(Size, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
  FROM size_pairs
),
size_bins AS (
  SELECT Store, Size, edges,
         CAST(least(greatest(1, len(list_filter(edges, lambda e: e < Size))),
                    greatest(len(edges) - 1, 1)) AS INTEGER) AS bin
  FROM size_pairs, size_edges
),
binned AS (
  SELECT Store, Size, bin, CAST(edges[bin] AS DOUBLE) AS lower,
         CAST(CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin + 1] END AS DOUBLE) AS upper
  FROM size_bins
)"""

STORE_SIZE_BINS_SQL = with_merged("SELECT Store, Size, bin, lower, upper FROM binned", _SIZE_BINS_CTE)

SIZE_BIN_SUMMARY_SQL = with_merged("""
SELECT f.bin, f.lower, f.upper, CAST(coalesce(s.count, 0) AS BIGINT) AS count,
       s.mean_sales, s.median_sales, s.std_sales
FROM (SELECT CAST(b AS INTEGER) AS bin, CAST(edges[b] AS DOUBLE) AS lower,
             CAST(CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[b + 1] END AS DOUBLE) AS upper
      FROM size_edges, range(1, greatest(len(edges) - 1, 1) + 1) r(b)) f
LEFT JOIN (
  SELECT bn.bin, count(m.Weekly_Sales) AS count, avg(m.Weekly_Sales) AS mean_sales,
         quantile_cont(m.Weekly_Sales, 0.5) AS median_sales, stddev_samp(m.Weekly_Sales) AS std_sales
  FROM merged m JOIN binned bn ON m.Store = bn.Store AND m.Size = bn.Size
  GROUP BY bn.bin) s ON f.bin = s.bin""", _SIZE_BINS_CTE)
