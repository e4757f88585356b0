"""Demand planning: the weekly panel, forecast features, forecasts and stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.forecast import fit_levels, forecast, simulate_stock, stock_policy
from demandlens.operators.panel import PANEL_COLUMNS, last_train_date, sales_weeks, split_by_time, weekly_panel, with_features
from demandlens.operators.prepare import parse_features, valid_sales
from demandlens.operators.segmentation import materialize
from demandlens.plans.inputs import raw_tables, with_merged
from demandlens.plans.segments import stability_tiers
from demandlens.session import by_store, join_path, output_root, store_parts
from demandlens.sources.schemas import GRAIN_KEYS, PAIR_KEYS
from demandlens.sources.writers import write_parquet

FEATURE_COLUMNS = ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday", "Temperature", "Fuel_Price", "CPI", "Unemployment", "Type", "Size",
                   "markdown_total", "markdown_active_count", "month", "weekofyear", "lag_1w", "lag_2w", "lag_4w", "lag_52w", "mean_4w", "mean_8w", "split"]
#: Simple forecasts and the feature each one repeats.
BASELINES = {"last_week": "lag_1w", "last_year": "lag_52w", "trailing_mean": "mean_8w"}


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel of the exports in ``data_dir``, as a lazy plan."""
    t = raw_tables(spark, data_dir)
    return weekly_panel(t["dept_sales"], t["store_features"], t["stores"])


def saved_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel, written once to the shared checkpoint folder, for analyses that read it several times."""
    return materialize(panel_rows(spark, data_dir))


def weekly_demand_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per store, department and week; written as a table and read back."""
    path = join_path(output_dir or output_root(spark), "weekly_demand_panel")
    return spark.read.parquet(write_parquet(panel_rows(spark, data_dir), path)).select(*PANEL_COLUMNS)


def panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, department and week of every panel row, from the sales export alone."""
    sales = raw_tables(spark, data_dir)["dept_sales"]
    return by_store(valid_sales(sales), store_parts(sales)).select(*GRAIN_KEYS).distinct()


def forecast_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past sales, trailing means, calendar, markdowns and context per panel row, split by time."""
    cut = last_train_date(panel_keys(spark, data_dir))
    return split_by_time(with_features(panel_rows(spark, data_dir)), cut).select(*FEATURE_COLUMNS)


def saved_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of the panel with its ``weeks``, an array of Date and Weekly_Sales, saved once.

    A series is bounded by the calendar. As one row it needs no further shuffle.
    """
    sales = raw_tables(spark, data_dir)["dept_sales"]
    weeks = sales_weeks(by_store(valid_sales(sales), store_parts(sales)))
    return materialize(weeks.groupBy(*PAIR_KEYS).agg(F.collect_list(F.struct("Date", "Weekly_Sales")).alias("weeks")))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the held-out weeks, learned before them, and of the coming weeks with known context."""
    series = saved_series(spark, data_dir)
    dates = series.select("Store", F.explode("weeks.Date").alias("Date"))
    sold = series.select(*PAIR_KEYS, F.filter("weeks", lambda w: w["Weekly_Sales"].isNotNull()).alias("weeks"))
    part = lambda seen: F.filter("weeks", lambda w: seen(w["Date"]))
    split = sold.crossJoin(F.broadcast(last_train_date(dates))).select(  # one row
        *PAIR_KEYS, part(lambda d: d <= F.col("_cut")).alias("weeks"), part(lambda d: d > F.col("_cut")).alias("ahead"))
    held_out = forecast(*fit_levels(split))
    context = parse_features(raw_tables(spark, data_dir)["store_features"]).select("Store", "Date", "IsHoliday")
    last = dates.distinct().join(context.where("IsHoliday is not null"), ["Store", "Date"]).agg(F.max("Date").alias("last"))
    coming = context.join(F.broadcast(last), F.col("Date") > F.col("last")).groupBy("Store").agg(F.collect_set("Date").alias("dates"))  # one row
    levels, seasons = fit_levels(sold)
    ahead = F.transform("dates", lambda d: F.struct(d.alias("Date"), F.lit(None).cast("double").alias("Weekly_Sales")))
    future = forecast(levels.join(coming, "Store").withColumn("ahead", ahead), seasons)
    both = held_out.withColumn("part", F.lit("test")).unionByName(future.withColumn("part", F.lit("future")))
    return both.select(*PAIR_KEYS, "Date", "part", "Weekly_Sales", "forecast")


def coherent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of pairs, departments, stores and the chain that add up: each is the sum of its pairs' forecasts."""
    pairs = materialize(demand_forecast(spark, data_dir))
    store, dept = F.col("Store"), F.col("Dept")
    node = lambda level, s=F.lit(None), d=F.lit(None): F.struct(F.lit(level).alias("level"), s.cast("long").alias("Store"), d.cast("int").alias("Dept"))
    nodes = F.explode(F.array(node("department", d=dept), node("store", s=store), node("total")))
    sums = pairs.select(nodes.alias("node"), "Date", "part", "Weekly_Sales", "forecast").groupBy("node", "Date", "part").agg(
        F.sum("Weekly_Sales").alias("Weekly_Sales"), F.sum("forecast").alias("forecast"))
    # A pair has one row per date and part, which is its own sum.
    return pairs.select(F.lit("pair").alias("level"), "*").unionByName(sums.select("node.*", "Date", "part", "Weekly_Sales", "forecast"))


def forecast_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of three simple forecasts on the held-out weeks, per stability tier and over all.

    One pass sums the errors per tier; the rows for all tiers add up those sums.
    """
    test = forecast_feature_table(spark, data_dir).where("split = 'test' and Weekly_Sales is not null")
    parts = store_parts(raw_tables(spark, data_dir)["dept_sales"])
    tiers = by_store(stability_tiers(spark, data_dir).select(*PAIR_KEYS, "stability_tier"), parts)  # as the panel is
    guesses = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(c).alias("guess")) for m, c in BASELINES.items()]))
    rows = test.join(tiers, PAIR_KEYS, "left").select(F.coalesce("stability_tier", F.lit("Unknown")).alias("stability_tier"), "Weekly_Sales", guesses.alias("g"))
    error = F.col("g.guess") - F.col("Weekly_Sales")
    sums = {"n_test": F.lit(1), "n_scored": F.col("g.guess").isNotNull().cast("int"), "absolute": F.abs(error), "square": error * error, "error": error,
            "sold": F.when(error.isNotNull(), F.abs("Weekly_Sales"))}
    per_tier = rows.groupBy("g.method", "stability_tier").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    every = per_tier.groupBy("method").agg(F.lit("All").alias("stability_tier"), *[F.sum(k).alias(k) for k in sums])
    mean = lambda c: F.try_divide(F.col(c), F.col("n_scored"))
    return per_tier.unionByName(every).select(
        "method", "stability_tier", "n_test", "n_scored", mean("absolute").alias("mae"), F.sqrt(mean("square")).alias("rmse"),
        mean("error").alias("bias"), F.try_divide("absolute", "sold").alias("wape"))


def replenishment_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety stock, reorder point and order-up-to level of every pair."""
    return stock_policy(panel_rows(spark, data_dir)).withColumn("is_short_history", F.col("n_weeks") < 12)


def replenishment_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock policy of the weeks before the cut, played through the held-out weeks."""
    rows = split_by_time(saved_panel(spark, data_dir).select(*PAIR_KEYS, "Date", "Weekly_Sales"))
    return simulate_stock(rows.where("split = 'test'"), stock_policy(rows.where("split = 'train'")))


# ----------------------------------------------------- the same results in SQL

_MEANS = ", ".join(f"avg(DISTINCT {c}) AS {c}" for c in ("Temperature", "Fuel_Price", "MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5",
                                                         "CPI", "Unemployment"))
PANEL_CTE = f"""panel AS (
  SELECT Store, Dept, Date, avg(DISTINCT Weekly_Sales) AS Weekly_Sales, bool_or(IsHoliday) AS IsHoliday, {_MEANS},
         any_value(Type) AS Type, any_value(Size) AS Size, CAST(count(*) AS BIGINT) AS n_rows,
         count(DISTINCT Weekly_Sales) > 1 AS is_restated
  FROM merged GROUP BY Store, Dept, Date
)"""

WEEKLY_DEMAND_PANEL_SQL = with_merged("SELECT * FROM panel", PANEL_CTE)

FEATURES_CTE = PANEL_CTE + """,
cut AS (
  SELECT min(Date) AS cut FROM (
    SELECT Date, sum(count(*)) OVER (ORDER BY Date) AS upto, sum(count(*)) OVER () AS total FROM panel GROUP BY Date)
  WHERE upto >= 0.8 * total
),
features AS (
  SELECT p.Store, p.Dept, p.Date, p.Weekly_Sales, p.IsHoliday, p.Temperature, p.Fuel_Price, p.CPI, p.Unemployment, p.Type, p.Size,
         coalesce(p.MarkDown1, 0) + coalesce(p.MarkDown2, 0) + coalesce(p.MarkDown3, 0) + coalesce(p.MarkDown4, 0) + coalesce(p.MarkDown5, 0) AS markdown_total,
         CAST(coalesce(p.MarkDown1 > 0, false) AS INT) + CAST(coalesce(p.MarkDown2 > 0, false) AS INT) + CAST(coalesce(p.MarkDown3 > 0, false) AS INT)
           + CAST(coalesce(p.MarkDown4 > 0, false) AS INT) + CAST(coalesce(p.MarkDown5 > 0, false) AS INT) AS markdown_active_count,
         CAST(month(p.Date) AS INT) AS month, CAST(weekofyear(p.Date) AS INT) AS weekofyear,
         a.Weekly_Sales AS lag_1w, b.Weekly_Sales AS lag_2w, c.Weekly_Sales AS lag_4w, d.Weekly_Sales AS lag_52w,
         avg(p.Weekly_Sales) OVER (PARTITION BY p.Store, p.Dept ORDER BY p.Date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_4w,
         avg(p.Weekly_Sales) OVER (PARTITION BY p.Store, p.Dept ORDER BY p.Date RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_8w,
         CASE WHEN p.Date <= cut THEN 'train' ELSE 'test' END AS split
  FROM panel p CROSS JOIN cut
  LEFT JOIN panel a ON a.Store = p.Store AND a.Dept = p.Dept AND a.Date = p.Date - 7
  LEFT JOIN panel b ON b.Store = p.Store AND b.Dept = p.Dept AND b.Date = p.Date - 14
  LEFT JOIN panel c ON c.Store = p.Store AND c.Dept = p.Dept AND c.Date = p.Date - 28
  LEFT JOIN panel d ON d.Store = p.Store AND d.Dept = p.Dept AND d.Date = p.Date - 364
)"""

FORECAST_FEATURE_TABLE_SQL = with_merged("SELECT * FROM features", FEATURES_CTE)

REPLENISHMENT_POLICY_SQL = with_merged("""
SELECT Store, Dept, n_weeks, mean_demand, std_demand, 1.645 * std_demand * sqrt(2) AS safety_stock,
       2 * mean_demand + 1.645 * std_demand * sqrt(2) AS reorder_point, 3 * mean_demand + 1.645 * std_demand * sqrt(3) AS order_up_to,
       n_weeks < 12 AS is_short_history
FROM (SELECT Store, Dept, CAST(count(Weekly_Sales) AS BIGINT) AS n_weeks, avg(CASE WHEN Weekly_Sales < 0 THEN 0 ELSE Weekly_Sales END) AS mean_demand,
             stddev_samp(CASE WHEN Weekly_Sales < 0 THEN 0 ELSE Weekly_Sales END) AS std_demand
      FROM panel GROUP BY Store, Dept)""", PANEL_CTE)

FORECAST_BASELINE_BACKTEST_SQL = with_merged("""
SELECT method, stability_tier, CAST(count(*) AS BIGINT) AS n_test, CAST(count(guess) AS BIGINT) AS n_scored,
       avg(abs(guess - y)) AS mae, sqrt(avg((guess - y) ** 2)) AS rmse, avg(guess - y) AS bias,
       sum(abs(guess - y)) / nullif(sum(CASE WHEN guess IS NOT NULL THEN abs(y) END), 0) AS wape
FROM (SELECT unnest(['All', coalesce(t.stability_tier, 'Unknown')]) AS stability_tier, f.* FROM (
        SELECT Store, Dept, Weekly_Sales AS y, unnest(['last_week', 'last_year', 'trailing_mean']) AS method, unnest([lag_1w, lag_52w, mean_8w]) AS guess
        FROM features WHERE split = 'test' AND Weekly_Sales IS NOT NULL) f
      LEFT JOIN (
        SELECT Store, Dept, CASE WHEN cv IS NULL THEN 'Unknown' WHEN cv <= quantile_cont(cv, 0.33) OVER () THEN 'Stable'
                                 WHEN cv <= quantile_cont(cv, 0.66) OVER () THEN 'Semi-Volatile' ELSE 'Highly Volatile' END AS stability_tier
        FROM (SELECT Store, Dept, stddev_samp(Weekly_Sales) / nullif(avg(Weekly_Sales), 0) AS cv FROM merged
              GROUP BY Store, Dept HAVING count(Weekly_Sales) >= 12)) t
      ON t.Store = f.Store AND t.Dept = f.Dept)
GROUP BY method, stability_tier""", FEATURES_CTE)
