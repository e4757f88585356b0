"""Volatility segmentation: stores, departments and store-department pairs.

Pair statistics are the one fact-sized aggregation here. Analyses that
derive thresholds from them and then classify with those thresholds
(quadrants, tiers, the watch list, the scorecard) compute the pair table once
into the shared checkpoint folder and read every part from that copy. So do
rankings from both ends, with their small store or department table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.segmentation import (
    entity_stats,
    high_impact_risk as high_impact_table,
    materialize,
    pair_quadrants as quadrant_table,
    pair_stats as pair_table,
    ranked_top,
    representative_pairs as representative_table,
    stability_tiers as tier_table,
    tier_chart_table as tier_chart,
    tier_summary as tier_summary_table,
    two_sided,
)
from demandlens.operators.timeseries import normalize_by_mean
from demandlens.plans.inputs import merged_rows, prebuilt, saved_once, with_merged
from demandlens.session import join_path, output_root
from demandlens.sources.writers import write_parquet

X = "Weekly_Sales"
TIER_COLUMNS = ["Store", "Dept", "n_weeks", "mean_sales", "median_sales", "std_sales",
                "total_sales", "cv_sales", "stability_tier"]


# ------------------------------------------------------------------ stores

def store_table(merged: DataFrame) -> DataFrame:
    """Per store: mean, std, count and cv of weekly sales."""
    out = entity_stats(merged, ["Store"], count="count", mean="mean", median=None,
                       std="std", total=None, cv="cv")
    return out.select("Store", "mean", "std", F.col("count").cast("long").alias("count"), "cv")


def store_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales level and volatility per store."""
    return store_table(merged_rows(spark, data_dir, with_stores=False))


def store_volatility_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most and least volatile stores among stores with mean > 0."""
    stores = materialize(store_table(merged_rows(spark, data_dir, with_stores=False)))
    kept = stores.where((F.col("mean") > 0) & F.col("cv").isNotNull())
    out = two_sided(kept, [F.col("cv").desc(), F.col("Store").asc()],
                    [F.col("cv").asc(), F.col("Store").asc()], k, "most_volatile", "most_stable")
    return out.select("side", "rank", "Store", "mean", "std", "count", "cv")


def store_volatility_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest cv, without a filter on the mean."""
    stores = store_table(merged_rows(spark, data_dir, with_stores=False))
    out = ranked_top(stores, [F.col("cv").desc_nulls_last(), F.col("Store").asc()], k)
    return out.select("rank", "Store", "mean", "std", "count", "cv")


# ------------------------------------------------------------- departments

def dept_table(merged: DataFrame, median: bool = True) -> DataFrame:
    """Per department across stores and weeks: level, spread, total, cv."""
    return entity_stats(merged, ["Dept"], count="dept_weeks",
                        median="median_sales" if median else None)


def dept_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department sales level, spread, total and volatility."""
    return dept_table(merged_rows(spark, data_dir, with_stores=False))


def dept_order() -> list:
    """Departments by mean sales descending, NULL means last, then Dept."""
    return [F.col("mean_sales").desc_nulls_last(), F.col("Dept").asc()]


def dept_reverse() -> list:
    """The exact reverse of :func:`dept_order`."""
    return [F.col("mean_sales").asc_nulls_first(), F.col("Dept").desc()]


def dept_ranking(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` departments with the highest and lowest mean sales."""
    depts = materialize(dept_table(merged_rows(spark, data_dir, with_stores=False)))
    out = two_sided(depts, dept_order(), dept_reverse(), k, "top", "bottom")
    return out.select("side", "rank", "Dept", F.col("dept_weeks").cast("long"), "mean_sales",
                      "median_sales", "std_sales", "total_sales", "cv_sales")


def chosen_departments(merged: DataFrame, top: int = 3, bottom: int = 1) -> DataFrame:
    """Labels of the leading and weakest departments by mean sales.

    Returns ``Dept, label`` with labels top_1..top_n and bottom_1..bottom_m
    (a department can carry two labels when there are few departments). At
    most ``top + bottom`` rows.
    """
    means = materialize(merged.where(F.col("Dept").isNotNull()).groupBy("Dept").agg(F.avg(X).alias("mean_sales")))
    first = ranked_top(means, dept_order(), top).select(
        "Dept", F.concat(F.lit("top_"), F.col("rank")).alias("label"))
    last = ranked_top(means, dept_reverse(), bottom).select(
        "Dept", F.concat(F.lit("bottom_"), F.col("rank")).alias("label"))
    return first.unionByName(last)


def dept_series(merged: DataFrame, labels: DataFrame) -> DataFrame:
    """Weekly totals across stores of the labelled departments.

    ``labels`` holds at most a handful of departments, so it is broadcast.
    """
    chosen = F.broadcast(labels.select("Dept").distinct())
    rows = merged.join(chosen, on="Dept", how="left_semi")
    return rows.groupBy("Date", "Dept").agg(F.coalesce(F.sum(X), F.lit(0.0)).alias(X))


def dept_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals of the three leading and the weakest department."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    return dept_series(merged, chosen_departments(merged)).select("Date", "Dept", X)


def dept_weekly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen departments' weekly totals side by side, one row per date."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    labels = chosen_departments(merged)
    series = dept_series(merged, labels)
    labelled = series.join(F.broadcast(labels), on="Dept", how="inner")
    names = ["top_1", "top_2", "top_3", "bottom_1"]
    wide = labelled.groupBy("Date").pivot("label", names).agg(F.first(X))
    return wide.select("Date", *[F.col(n).cast("double").alias(n) for n in names])


def dept_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chosen department's weekly totals over its own average."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    series = dept_series(merged, chosen_departments(merged))
    return normalize_by_mean(series, ["Dept"], X, "sales_index").select("Date", "Dept", "sales_index")


# ------------------------------------------------------------------- pairs

def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store-department series: weeks, mean, median, std, total, cv."""
    return pair_table(merged_rows(spark, data_dir, with_stores=False, by_store=True))


def pair_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As pair_stats with a sketch-based median."""
    return pair_table(merged_rows(spark, data_dir, with_stores=False, by_store=True), approx_median=True)


def _pairs_once(spark: SparkSession, data_dir: str, median: bool = False) -> DataFrame:
    """Pair statistics, saved. A run over one written export computes them once for all its tables."""
    if prebuilt(data_dir) is not None:
        pairs = saved_once(data_dir, "pairs", lambda: materialize(pair_stats(spark, data_dir)))
        return pairs if median else pairs.drop("median_sales")
    merged = merged_rows(spark, data_dir, with_stores=False, by_store=True)
    return materialize(entity_stats(merged, ["Store", "Dept"], median="median_sales" if median else None))


def pair_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and stability bucket and quadrant of every pair."""
    q = quadrant_table(_pairs_once(spark, data_dir))
    return q.select("Store", "Dept", "n_weeks", "mean_sales", "std_sales", "cv_sales",
                    "volume_bucket", "stability_bucket", "quadrant")


def representative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typical pair per quadrant."""
    return representative_table(quadrant_table(_pairs_once(spark, data_dir)))


def quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pairs per quadrant."""
    q = quadrant_table(_pairs_once(spark, data_dir))
    return q.groupBy("quadrant").agg(F.count(F.lit(1)).cast("long").alias("n"))


def representative_pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly series of the representative pairs, raw and over the pair mean.

    There is one representative per quadrant (at most four pairs), so the
    pair list is broadcast to filter the fact rows before they are joined.
    """
    reps = materialize(representative_table(quadrant_table(_pairs_once(spark, data_dir))).select("Store", "Dept", "quadrant"))
    merged = merged_rows(spark, data_dir, with_stores=False, pairs=reps.select("Store", "Dept"))
    rows = merged.join(F.broadcast(reps), on=["Store", "Dept"], how="inner")
    weekly = rows.groupBy("Store", "Dept", "quadrant", "Date").agg(
        F.coalesce(F.sum(X), F.lit(0.0)).alias(X))
    # ``weekly`` holds one row per pair and week, so each window is bounded
    # by the calendar, however many rows a pair has.
    out = normalize_by_mean(weekly, ["Store", "Dept"], X, "sales_index", on_zero="one")
    return out.select("Store", "Dept", "quadrant", "Date", X, "sales_index")


def _tiers(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return tier_table(_pairs_once(spark, data_dir, median=True), **kwargs)


def stability_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility tiers of pairs with 12+ weeks (signed cv)."""
    return _tiers(spark, data_dir).select(*TIER_COLUMNS)


def stability_tiers_abs_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility tiers on |cv|, so negative means do not look stable."""
    return _tiers(spark, data_dir, cv="abs").select(*TIER_COLUMNS)


def stability_tiers_positive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility tiers over pairs with a positive mean only."""
    return _tiers(spark, data_dir, cv="positive_mean").select(*TIER_COLUMNS)


def stability_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility tiers with sketch-based cuts, reported with each row."""
    return _tiers(spark, data_dir, approx=True, report_cuts=True).select(
        *TIER_COLUMNS, "cut_low", "cut_high")


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and revenue per stability tier."""
    return tier_summary_table(tier_table(_pairs_once(spark, data_dir)))


def tier_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three named tiers in chart order."""
    return tier_chart(tier_summary_table(tier_table(_pairs_once(spark, data_dir))))


def high_impact_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch list of high-volume, highly volatile pairs."""
    return high_impact_table(tier_table(_pairs_once(spark, data_dir)))


def scorecard(pairs: DataFrame) -> DataFrame:
    """One row per pair: statistics, quadrant, tier and the two markers.

    ``pairs`` must be materialized pair statistics; every part is derived
    from it. Representatives (one per quadrant) and the watch list (at most
    fifteen) are bounded lists and are broadcast.
    """
    quads = quadrant_table(pairs)
    tiers = tier_table(pairs).select("Store", "Dept", "stability_tier")
    reps = representative_table(quads).select("Store", "Dept", F.lit(True).alias("is_representative"))
    watch = high_impact_table(tier_table(pairs)).select(
        "Store", "Dept", F.lit(True).alias("is_high_impact"))
    out = (quads.join(tiers, on=["Store", "Dept"], how="left")
           .join(F.broadcast(reps), on=["Store", "Dept"], how="left")
           .join(F.broadcast(watch), on=["Store", "Dept"], how="left"))
    return out.select("Store", "Dept", "n_weeks", "mean_sales", "std_sales", "total_sales",
                      "cv_sales", "quadrant", "stability_tier",
                      F.coalesce(F.col("is_representative"), F.lit(False)).alias("is_representative"),
                      F.coalesce(F.col("is_high_impact"), F.lit(False)).alias("is_high_impact"))


def store_dept_scorecard(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Write and return the combined per-pair segmentation table."""
    card = scorecard(_pairs_once(spark, data_dir))
    path = join_path(output_dir or output_root(spark), "store_dept_scorecard")
    return spark.read.parquet(write_parquet(card, path))


def volatility_risk_report(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Risk job: write per-pair tiers, the watch list and the tier summary.

    The tier table is written first; the watch list and the summary are read
    from that written table, so all three agree on every pair's statistics
    and on the cut values.
    """
    out_dir = output_dir or output_root(spark)
    tiers_path = join_path(out_dir, "pair_tiers")
    tiers = spark.read.parquet(write_parquet(_tiers(spark, data_dir).select(*TIER_COLUMNS), tiers_path))
    write_parquet(high_impact_table(tiers), join_path(out_dir, "high_impact_watch_list"))
    summary_path = join_path(out_dir, "tier_summary")
    return spark.read.parquet(write_parquet(tier_summary_table(tiers).coalesce(1), summary_path))


# ----------------------------------------------------- the same results in SQL

_STORE_CTE = """
store_stats AS (
  SELECT Store, avg(Weekly_Sales) AS mean, stddev_samp(Weekly_Sales) AS std,
         CAST(count(Weekly_Sales) AS BIGINT) AS count,
         stddev_samp(Weekly_Sales) / nullif(avg(Weekly_Sales), 0) AS cv
  FROM merged WHERE Store IS NOT NULL GROUP BY Store
)"""

STORE_VOLATILITY_SQL = with_merged("SELECT * FROM store_stats", _STORE_CTE)

STORE_VOLATILITY_EXTREMES_SQL = with_merged("""
SELECT * FROM (
  SELECT 'most_volatile' AS side,
         CAST(row_number() OVER (ORDER BY cv DESC, Store) AS INTEGER) AS rank, Store, mean, std, count, cv
  FROM store_stats WHERE mean > 0 AND cv IS NOT NULL
  QUALIFY row_number() OVER (ORDER BY cv DESC, Store) <= 10
  UNION ALL
  SELECT 'most_stable', CAST(row_number() OVER (ORDER BY cv ASC, Store) AS INTEGER),
         Store, mean, std, count, cv
  FROM store_stats WHERE mean > 0 AND cv IS NOT NULL
  QUALIFY row_number() OVER (ORDER BY cv ASC, Store) <= 10)""", _STORE_CTE)

STORE_VOLATILITY_TOP_SQL = with_merged("""
SELECT CAST(row_number() OVER (ORDER BY cv DESC NULLS LAST, Store) AS INTEGER) AS rank,
       Store, mean, std, count, cv
FROM store_stats QUALIFY rank <= 10""", _STORE_CTE)

_DEPT_CTE = """
dept_stats AS (
  SELECT Dept, CAST(count(Weekly_Sales) AS BIGINT) AS dept_weeks, avg(Weekly_Sales) AS mean_sales,
         quantile_cont(Weekly_Sales, 0.5) AS median_sales, stddev_samp(Weekly_Sales) AS std_sales,
         coalesce(sum(Weekly_Sales), 0.0) AS total_sales,
         stddev_samp(Weekly_Sales) / nullif(avg(Weekly_Sales), 0) AS cv_sales
  FROM merged WHERE Dept IS NOT NULL GROUP BY Dept
),
dept_pos AS (
  SELECT Dept, row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, Dept) AS pos,
         row_number() OVER (ORDER BY mean_sales ASC NULLS FIRST, Dept DESC) AS rpos
  FROM dept_stats
),
dept_labels AS (
  SELECT Dept, 'top_' || pos AS label FROM dept_pos WHERE pos <= 3
  UNION ALL
  SELECT Dept, 'bottom_' || rpos FROM dept_pos WHERE rpos <= 1
),
dept_series AS (
  SELECT Date, Dept, coalesce(sum(Weekly_Sales), 0.0) AS Weekly_Sales
  FROM merged WHERE Dept IN (SELECT Dept FROM dept_labels) GROUP BY Date, Dept
)"""

DEPT_STATS_SQL = with_merged("SELECT * FROM dept_stats", _DEPT_CTE)

DEPT_RANKING_SQL = with_merged("""
SELECT side, CAST(rank AS INTEGER) AS rank, d.Dept, dept_weeks, mean_sales, median_sales, std_sales,
       total_sales, cv_sales
FROM (SELECT 'top' AS side, pos AS rank, Dept FROM dept_pos WHERE pos <= 15
      UNION ALL SELECT 'bottom', rpos, Dept FROM dept_pos WHERE rpos <= 15) p
JOIN dept_stats d ON d.Dept = p.Dept""", _DEPT_CTE)

DEPT_WEEKLY_SERIES_SQL = with_merged("SELECT Date, Dept, Weekly_Sales FROM dept_series", _DEPT_CTE)

DEPT_WEEKLY_WIDE_SQL = with_merged("""
SELECT s.Date,
       max(CASE WHEN l.label = 'top_1' THEN s.Weekly_Sales END) AS top_1,
       max(CASE WHEN l.label = 'top_2' THEN s.Weekly_Sales END) AS top_2,
       max(CASE WHEN l.label = 'top_3' THEN s.Weekly_Sales END) AS top_3,
       max(CASE WHEN l.label = 'bottom_1' THEN s.Weekly_Sales END) AS bottom_1
FROM dept_series s JOIN dept_labels l ON s.Dept = l.Dept GROUP BY s.Date""", _DEPT_CTE)

DEPT_SEASONAL_INDEX_SQL = with_merged("""
SELECT Date, Dept, Weekly_Sales / nullif(avg(Weekly_Sales) OVER (PARTITION BY Dept), 0) AS sales_index
FROM dept_series""", _DEPT_CTE)

_PAIR_CTE = """
pairs AS (
  SELECT Store, Dept, CAST(count(Weekly_Sales) AS BIGINT) AS n_weeks, avg(Weekly_Sales) AS mean_sales,
         quantile_cont(Weekly_Sales, 0.5) AS median_sales, stddev_samp(Weekly_Sales) AS std_sales,
         coalesce(sum(Weekly_Sales), 0.0) AS total_sales,
         stddev_samp(Weekly_Sales) / nullif(avg(Weekly_Sales), 0) AS cv_sales
  FROM merged WHERE Store IS NOT NULL AND Dept IS NOT NULL GROUP BY Store, Dept
),
qcuts AS (
  SELECT quantile_cont(mean_sales, 0.75) AS vol, quantile_cont(cv_sales, 0.75) AS stab FROM pairs
),
quadrants AS (
  SELECT Store, Dept, n_weeks, mean_sales, std_sales, cv_sales,
         CASE WHEN mean_sales >= vol THEN 'High volume' ELSE 'Low/Medium volume' END AS volume_bucket,
         CASE WHEN cv_sales >= stab THEN 'Volatile' ELSE 'Stable/Moderate' END AS stability_bucket,
         volume_bucket || ' × ' || stability_bucket AS quadrant
  FROM pairs, qcuts
),
qtargets AS (
  SELECT quadrant, quantile_cont(mean_sales, 0.5) AS tm, quantile_cont(cv_sales, 0.5) AS tc
  FROM quadrants GROUP BY quadrant
),
reps AS (
  SELECT Store, Dept, n_weeks, mean_sales, std_sales, cv_sales, quadrant
  FROM (SELECT q.*, CAST(printf('%.8e', abs(mean_sales - tm) + abs(cv_sales - tc)) AS DOUBLE) AS d
        FROM quadrants q JOIN qtargets t USING (quadrant))
  QUALIFY row_number() OVER (PARTITION BY quadrant ORDER BY d ASC NULLS LAST, Store, Dept) = 1
),
eligible AS (SELECT * FROM pairs WHERE n_weeks >= 12),
tcuts AS (
  SELECT quantile_cont(cv_sales, 0.33) AS q33, quantile_cont(cv_sales, 0.66) AS q66 FROM eligible
),
tiers AS (
  SELECT Store, Dept, n_weeks, mean_sales, median_sales, std_sales, total_sales, cv_sales,
         CASE WHEN cv_sales IS NULL THEN 'Unknown' WHEN cv_sales <= q33 THEN 'Stable'
              WHEN cv_sales <= q66 THEN 'Semi-Volatile' ELSE 'Highly Volatile' END AS stability_tier
  FROM eligible, tcuts
),
tier_summary AS (
  SELECT stability_tier, CAST(count(*) AS BIGINT) AS pair_count, avg(cv_sales) AS avg_cv,
         avg(mean_sales) AS avg_mean_sales, coalesce(sum(total_sales), 0.0) AS total_sales,
         coalesce(sum(total_sales), 0.0) / nullif(sum(sum(total_sales)) OVER (), 0) AS sales_share
  FROM tiers GROUP BY stability_tier
),
watch AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_sales DESC, cv_sales DESC NULLS LAST, Store, Dept)
              AS INTEGER) AS rank,
         Store, Dept, n_weeks, mean_sales, std_sales, cv_sales, total_sales, stability_tier
  FROM tiers, (SELECT quantile_cont(mean_sales, 0.75) AS vt FROM tiers) v
  WHERE stability_tier = 'Highly Volatile' AND mean_sales >= vt
  QUALIFY rank <= 15
)"""

PAIR_STATS_SQL = with_merged("SELECT * FROM pairs", _PAIR_CTE)

PAIR_QUADRANTS_SQL = with_merged("SELECT * FROM quadrants", _PAIR_CTE)

REPRESENTATIVE_PAIRS_SQL = with_merged("SELECT * FROM reps", _PAIR_CTE)

QUADRANT_COUNTS_SQL = with_merged(
    "SELECT quadrant, CAST(count(*) AS BIGINT) AS n FROM quadrants GROUP BY quadrant", _PAIR_CTE)

REPRESENTATIVE_PAIR_SERIES_SQL = with_merged("""
SELECT Store, Dept, quadrant, Date, Weekly_Sales,
       Weekly_Sales / CASE WHEN avg(Weekly_Sales) OVER (PARTITION BY Store, Dept) = 0 THEN 1.0
                           ELSE avg(Weekly_Sales) OVER (PARTITION BY Store, Dept) END AS sales_index
FROM (SELECT m.Store, m.Dept, r.quadrant, m.Date, coalesce(sum(m.Weekly_Sales), 0.0) AS Weekly_Sales
      FROM merged m JOIN reps r ON m.Store = r.Store AND m.Dept = r.Dept
      GROUP BY m.Store, m.Dept, r.quadrant, m.Date)""", _PAIR_CTE)

STABILITY_TIERS_SQL = with_merged("SELECT * FROM tiers", _PAIR_CTE)

STABILITY_TIERS_ABS_CV_SQL = with_merged("""
SELECT Store, Dept, n_weeks, mean_sales, median_sales, std_sales, total_sales, abs(cv_sales) AS cv_sales,
       CASE WHEN cv_sales IS NULL THEN 'Unknown' WHEN abs(cv_sales) <= q33 THEN 'Stable'
            WHEN abs(cv_sales) <= q66 THEN 'Semi-Volatile' ELSE 'Highly Volatile' END AS stability_tier
FROM eligible,
     (SELECT quantile_cont(abs(cv_sales), 0.33) AS q33, quantile_cont(abs(cv_sales), 0.66) AS q66
      FROM eligible) c""", _PAIR_CTE)

STABILITY_TIERS_POSITIVE_MEAN_SQL = with_merged("""
SELECT Store, Dept, n_weeks, mean_sales, median_sales, std_sales, total_sales, cv_sales,
       CASE WHEN cv_sales IS NULL THEN 'Unknown' WHEN cv_sales <= q33 THEN 'Stable'
            WHEN cv_sales <= q66 THEN 'Semi-Volatile' ELSE 'Highly Volatile' END AS stability_tier
FROM eligible,
     (SELECT quantile_cont(cv_sales, 0.33) AS q33, quantile_cont(cv_sales, 0.66) AS q66
      FROM eligible WHERE mean_sales > 0) c
WHERE mean_sales > 0""", _PAIR_CTE)

TIER_SUMMARY_SQL = with_merged("SELECT * FROM tier_summary", _PAIR_CTE)

TIER_CHART_TABLE_SQL = with_merged("""
SELECT l.position, l.stability_tier, s.pair_count, s.total_sales
FROM (VALUES (1, 'Stable'), (2, 'Semi-Volatile'), (3, 'Highly Volatile')) l(position, stability_tier)
LEFT JOIN tier_summary s ON s.stability_tier = l.stability_tier""", _PAIR_CTE)

HIGH_IMPACT_RISK_SQL = with_merged("SELECT * FROM watch", _PAIR_CTE)

STORE_DEPT_SCORECARD_SQL = with_merged("""
SELECT q.Store, q.Dept, q.n_weeks, q.mean_sales, p.std_sales, p.total_sales, q.cv_sales, q.quadrant,
       t.stability_tier, r.Store IS NOT NULL AS is_representative, w.Store IS NOT NULL AS is_high_impact
FROM quadrants q
JOIN pairs p ON p.Store = q.Store AND p.Dept = q.Dept
LEFT JOIN tiers t ON t.Store = q.Store AND t.Dept = q.Dept
LEFT JOIN reps r ON r.Store = q.Store AND r.Dept = q.Dept
LEFT JOIN watch w ON w.Store = q.Store AND w.Dept = q.Dept""", _PAIR_CTE)

VOLATILITY_RISK_REPORT_SQL = TIER_SUMMARY_SQL
