"""The weekly demand panel: one row per store, department and week.

Exports resend rows and restate earlier weeks, so the merged table can hold a
week several times. The panel brings it to one row per key and is the base of
all forecasting and monitoring work. Lags and trailing means go by date distance, not
by row position, so a missing week never shifts them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.expressions import markdown_active_count, markdown_total
from demandlens.operators.prepare import parse_features, valid_sales
from demandlens.session import by_store, store_parts
from demandlens.sources.schemas import EXPORT_COLUMNS, GRAIN_KEYS, MARKDOWN_COLUMNS, PAIR_KEYS

PANEL_COLUMNS = [*EXPORT_COLUMNS, "n_rows", "is_restated"]
CONTEXT_MEANS = ["Temperature", "Fuel_Price", *MARKDOWN_COLUMNS, "CPI", "Unemployment"]


def sales_weeks(sales: DataFrame) -> DataFrame:
    """Parsed sales rows brought to one row per store, department and week.

    Weekly_Sales is the mean of the distinct values, as no column tells which restatement
    is the newest. The distinct aggregate first collapses repeated rows in each task, so a
    week that was resent very often is no hot group.
    """
    return sales.groupBy(*GRAIN_KEYS).agg(
        F.expr("avg(DISTINCT Weekly_Sales)").alias("Weekly_Sales"), F.count(F.lit(1)).alias("n_sales"),
        (F.count_distinct("Weekly_Sales") > 1).alias("is_restated"))


def _mean(rows: str, name: str) -> Column:
    """Mean of the distinct values of a field in an array of rows; NULL if there is none. Sorting makes the sum independent of arrival."""
    values = F.array_distinct(F.filter(F.transform(rows, lambda r: r[name]), lambda v: v.isNotNull()))
    total = F.aggregate(F.array_sort(values), F.lit(0.0), lambda s, v: s + v)
    return F.when(F.size(rows) == 1, F.get(rows, F.lit(0))[name]).otherwise(F.try_divide(total, F.size(values)))


def context_weeks(features: DataFrame) -> DataFrame:
    """Parsed context rows brought to one row per store and week, each column by itself.

    A week has few distinct rows, mostly one, so they are collected whole: a set per column would take most of the time, and
    nine distinct means would copy every row ten times.
    """
    values = F.struct(*[(F.col(c) + 0.0).alias(c) for c in CONTEXT_MEANS])  # -0.0 and 0.0 are one value
    return features.groupBy("Store", "Date").agg(
        F.max("IsHoliday").alias("IsHoliday"), F.count(F.lit(1)).alias("n_context"), F.collect_set(values).alias("_rows")).select(
        "Store", "Date", "IsHoliday", "n_context", *[_mean("_rows", c).alias(c) for c in CONTEXT_MEANS])


def join_weeks(sales: DataFrame, context: DataFrame, stores: DataFrame) -> DataFrame:
    """The panel from weekly sales, weekly context and the store dimension.

    ``n_rows`` is the number of merged rows of a week: each of its sales rows meets each
    context row, or stands alone. The merged rows themselves are never built.
    """
    joined = sales.join(context, ["Store", "Date"], "left").join(stores.select("Store", "Type", "Size"), "Store", "left")
    n_rows = F.col("n_sales") * F.coalesce(F.col("n_context"), F.lit(1))
    return joined.select(*EXPORT_COLUMNS, n_rows.cast("long").alias("n_rows"), "is_restated")


def weekly_panel(raw_sales: DataFrame, raw_features: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """The panel of the three raw exports; weeks without sales rows are not filled in."""
    return panel_of(valid_sales(raw_sales), parse_features(raw_features), raw_stores, store_parts(raw_sales))


def panel_of(sales: DataFrame, features: DataFrame, stores: DataFrame, parts: int | None) -> DataFrame:
    """The panel of parsed exports.

    Both are dealt out by Store first, into so many ``parts``. All that follows, here and in windows or groups over
    a pair's weeks, stays within a store and needs no other shuffle.
    """
    return join_weeks(sales_weeks(by_store(sales, parts)), context_weeks(by_store(features, parts)), stores)


def days_back(first: int, last: int) -> Window:
    """Window over a pair's rows dated ``last`` to ``first`` days earlier, e.g. (28, 1).

    A pair has at most one row per week, so no group grows beyond the calendar.
    """
    return Window.partitionBy(*PAIR_KEYS).orderBy(F.unix_date("Date")).rangeBetween(-first, -last)


def lagged(days: int, x: Column | str = "Weekly_Sales") -> Column:
    """The pair's value exactly ``days`` earlier; NULL without such a row."""
    return F.max(x).over(days_back(days, days))


def with_features(panel: DataFrame, lags: Mapping[str, int] | None = None, means: Mapping[str, int] | None = None) -> DataFrame:
    """Add calendar, markdown and past-sales columns. All windows share one shuffle and one sort."""
    lags = lags or {"lag_1w": 7, "lag_2w": 14, "lag_4w": 28, "lag_52w": 364}
    means = means or {"mean_4w": 28, "mean_8w": 56}
    return panel.select(
        "*", markdown_total(MARKDOWN_COLUMNS).alias("markdown_total"),
        markdown_active_count(MARKDOWN_COLUMNS).cast("int").alias("markdown_active_count"),
        F.month("Date").alias("month"), F.weekofyear("Date").alias("weekofyear"),
        *[lagged(days).alias(name) for name, days in lags.items()],
        *[F.avg("Weekly_Sales").over(days_back(days, 1)).alias(name) for name, days in means.items()])


def last_train_date(rows: DataFrame, train_percent: int = 80) -> DataFrame:
    """One row with ``_cut``, the earliest date that has ``train_percent`` of all rows on or before it."""
    dates = rows.groupBy("Date").agg(F.count(F.lit(1)).alias("n"))  # one row per calendar week
    upto = F.sum("n").over(Window.orderBy("Date"))
    total = F.sum("n").over(Window.partitionBy())
    return dates.select("Date", upto.alias("upto"), total.alias("total")).where(
        F.col("upto") * 100 >= F.col("total") * train_percent).agg(F.min("Date").alias("_cut"))


def split_by_time(rows: DataFrame, cut: DataFrame | None = None) -> DataFrame:
    """Add ``split``: train up to the :func:`last_train_date` of ``rows``, or up to ``cut``, then test."""
    cut = last_train_date(rows) if cut is None else cut
    return rows.crossJoin(F.broadcast(cut)).withColumn(  # the cut is one row
        "split", F.when(F.col("Date") <= F.col("_cut"), "train").otherwise("test")).drop("_cut")
