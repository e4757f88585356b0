"""What drives demand, and which weeks and series need a look, over the weekly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.expressions import markdown_total
from demandlens.operators.level_shifts import level_shifts
from demandlens.operators.panel import days_back, lagged, sales_weeks
from demandlens.operators.prepare import valid_sales
from demandlens.operators.shapes import group_shapes, year_shapes
from demandlens.plans.forecasting import FEATURES_CTE, PANEL_CTE, panel_rows
from demandlens.plans.inputs import raw_tables, with_merged
from demandlens.session import by_store, store_parts
from demandlens.sources.schemas import MARKDOWN_COLUMNS, PAIR_KEYS

X = "Weekly_Sales"
DRIVERS = ["Temperature", "Fuel_Price", "CPI", "Unemployment", "markdown_total", "IsHoliday"]
LEAST_HISTORY = 12
BEYOND = 0.001


def _sold_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_rows(spark, data_dir).where(F.col(X).isNotNull())


def dept_driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each department's sales move with each driver, within its pairs.

    Each pair contributes its co-moments around its own means; their sums per department give
    the correlation. So differences between stores play no part, and no row is read twice.
    """
    rows = _sold_weeks(spark, data_dir).select(*PAIR_KEYS, X, markdown_total(MARKDOWN_COLUMNS).alias("markdown_total"), "Temperature", "Fuel_Price", "CPI",
                                               "Unemployment", F.col("IsHoliday").cast("double").alias("IsHoliday"))

    def moments(d: str):
        y = F.when(F.col(d).isNotNull(), F.col(X))
        n = F.count(d)
        # Merged partial spreads of equal values are not exactly 0.
        spread = lambda v: F.when(F.min(v) < F.max(v), F.var_pop(v) * n).otherwise(0.0)
        return F.struct(F.lit(d).alias("driver"), n.alias("n"), spread(F.col(d)).alias("xx"), spread(y).alias("yy"), (F.covar_pop(d, X) * n).alias("xy"))

    pairs = rows.groupBy(*PAIR_KEYS).agg(F.array(*[moments(d) for d in DRIVERS]).alias("m")).select("Dept", F.inline("m"))
    sums = pairs.groupBy("Dept", "driver").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("xx", "yy", "xy")])
    r = F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))
    known = sums.select("Dept", "driver", "n", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"), r.isNotNull().alias("known"))
    # A department of the panel without any sales still has its six rows.
    depts = valid_sales(raw_tables(spark, data_dir)["dept_sales"]).select("Dept").distinct().select("Dept", F.explode(F.array(*map(F.lit, DRIVERS))).alias("driver"))
    return depts.join(known, ["Dept", "driver"], "left").select(
        "Dept", "driver", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(F.col("known"), F.col("r")).alias("correlation"))


def promo_effect_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """What promotions add to sales: growth over the year before, against stores without one in the same week."""
    total = markdown_total(MARKDOWN_COLUMNS)
    rows = panel_rows(spark, data_dir).where((F.col(X) > 0) & F.col("IsHoliday").isNotNull()).select(*PAIR_KEYS, "Date", "IsHoliday", X, total.alias("total"))
    earlier = lagged(364, F.when(F.col("total") <= 0, F.col(X)))
    grown = rows.select("Dept", "Date", "IsHoliday", (F.col("total") > 0).alias("promoted"), F.log(F.col(X) / earlier).alias("growth")).where("growth is not null")
    of = lambda promoted: F.when(F.col("promoted") == promoted, F.col("growth"))
    weeks = grown.groupBy("Dept", "Date", "IsHoliday").agg(
        (F.avg(of(True)) - F.avg(of(False))).alias("gap"), F.count(of(True)).alias("n_promoted"), F.count(of(False)).alias("n_control")).where("gap is not null")
    return weeks.groupBy("Dept", "IsHoliday").agg(
        F.count("*").alias("n_weeks"), F.sum("n_promoted").alias("n_promoted"), F.sum("n_control").alias("n_control"),
        F.expm1(F.sum(F.col("gap") * F.col("n_promoted")) / F.sum("n_promoted")).alias("effect"))


def demand_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks outside the usual range of the pair's own past year; returning peaks are marked."""
    past = days_back(364, 1)
    quartile = F.percentile(X, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(past)
    rows = _sold_weeks(spark, data_dir).select(*PAIR_KEYS, "Date", X, "IsHoliday", quartile.alias("q"), F.count(X).over(past).alias("n"))
    reach = 1.5 * (F.col("q")[2] - F.col("q")[0])
    ranged = rows.select(*PAIR_KEYS, "Date", X, "IsHoliday", F.col("q")[1].alias("expected"), (F.col("q")[0] - reach).alias("lower"),
                         (F.col("q")[2] + reach).alias("upper"), (F.col("n") >= LEAST_HISTORY).alias("judged"))
    direction = F.when(~F.col("judged"), None).when(F.col(X) < F.col("lower") - BEYOND, "low").when(F.col(X) > F.col("upper") + BEYOND, "high")
    marked = ranged.withColumn("direction", direction).withColumn("earlier", lagged(364, "direction"))
    return marked.where("direction is not null").select(*PAIR_KEYS, "Date", X, "IsHoliday", "expected", "lower", "upper", "direction",
                                                        F.coalesce(F.col("earlier") == F.col("direction"), F.lit(False)).alias("is_recurring"))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the sales level of a pair changed for good, with its level on both sides."""
    sales = raw_tables(spark, data_dir)["dept_sales"]
    return level_shifts(sales_weeks(by_store(valid_sales(sales), store_parts(sales))))


def demand_shape_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in six groups of similar years, with each pair's distance to its group's mean year."""
    return group_shapes(year_shapes(_sold_weeks(spark, data_dir)))


# ----------------------------------------------------- the same results in SQL

DEPT_DRIVER_CORRELATION_SQL = with_merged("""
SELECT d.Dept, d.driver, CAST(count(x) AS BIGINT) AS n,
       CASE WHEN max(abs(x)) > 1e-9 AND max(abs(y)) > 1e-9 THEN sum(x * y) / sqrt(sum(x * x) * sum(y * y)) END AS correlation
FROM (SELECT DISTINCT Dept, unnest(['Temperature', 'Fuel_Price', 'CPI', 'Unemployment', 'markdown_total', 'IsHoliday']) AS driver FROM panel) d
LEFT JOIN (
  SELECT Dept, driver, v - avg(v) OVER (PARTITION BY Store, Dept, driver) AS x, y - avg(y) OVER (PARTITION BY Store, Dept, driver) AS y
  FROM (SELECT Store, Dept, Weekly_Sales AS y, unnest(['Temperature', 'Fuel_Price', 'CPI', 'Unemployment', 'markdown_total', 'IsHoliday']) AS driver,
               unnest([Temperature, Fuel_Price, CPI, Unemployment, markdown_total, CAST(IsHoliday AS DOUBLE)]) AS v
        FROM features WHERE Weekly_Sales IS NOT NULL)
  WHERE v IS NOT NULL) r ON r.Dept = d.Dept AND r.driver = d.driver
GROUP BY d.Dept, d.driver""", FEATURES_CTE)

PROMO_EFFECT_BY_DEPT_SQL = with_merged("""
SELECT Dept, IsHoliday, CAST(count(*) AS BIGINT) AS n_weeks, CAST(sum(np) AS BIGINT) AS n_promoted, CAST(sum(nc) AS BIGINT) AS n_control,
       exp(sum(gap * np) / sum(np)) - 1 AS effect
FROM (SELECT p.Dept, p.Date, p.IsHoliday, count(*) FILTER (p.markdown_total > 0) AS np, count(*) FILTER (p.markdown_total <= 0) AS nc,
             avg(ln(p.Weekly_Sales / e.Weekly_Sales)) FILTER (p.markdown_total > 0) - avg(ln(p.Weekly_Sales / e.Weekly_Sales)) FILTER (p.markdown_total <= 0) AS gap
      FROM features p JOIN features e ON e.Store = p.Store AND e.Dept = p.Dept AND e.Date = p.Date - 364
      WHERE p.Weekly_Sales > 0 AND p.IsHoliday IS NOT NULL AND e.Weekly_Sales > 0 AND e.IsHoliday IS NOT NULL AND e.markdown_total <= 0
      GROUP BY p.Dept, p.Date, p.IsHoliday)
WHERE np > 0 AND nc > 0 GROUP BY Dept, IsHoliday""", FEATURES_CTE)

DEMAND_EXCEPTIONS_SQL = with_merged("""
SELECT c.Store, c.Dept, c.Date, c.Weekly_Sales, c.IsHoliday, c.expected, c.lower, c.upper, c.direction, coalesce(e.direction = c.direction, false) AS is_recurring
FROM judged c LEFT JOIN judged e ON e.Store = c.Store AND e.Dept = c.Dept AND e.Date = c.Date - 364
WHERE c.direction IS NOT NULL""", PANEL_CTE + """,
judged AS (
  SELECT *, CASE WHEN n < 12 THEN NULL WHEN Weekly_Sales < lower - 0.001 THEN 'low' WHEN Weekly_Sales > upper + 0.001 THEN 'high' END AS direction
  FROM (SELECT p.Store, p.Dept, p.Date, any_value(p.Weekly_Sales) AS Weekly_Sales, any_value(p.IsHoliday) AS IsHoliday, count(*) AS n,
               median(h.Weekly_Sales) AS expected,
               2.5 * quantile_cont(h.Weekly_Sales, 0.25) - 1.5 * quantile_cont(h.Weekly_Sales, 0.75) AS lower,
               2.5 * quantile_cont(h.Weekly_Sales, 0.75) - 1.5 * quantile_cont(h.Weekly_Sales, 0.25) AS upper
        FROM panel p JOIN panel h ON h.Store = p.Store AND h.Dept = p.Dept AND h.Date BETWEEN p.Date - 364 AND p.Date - 1
        WHERE p.Weekly_Sales IS NOT NULL AND h.Weekly_Sales IS NOT NULL GROUP BY p.Store, p.Dept, p.Date))""")
