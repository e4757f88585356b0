"""A seasonal demand model fitted over all series, and the stock policy built on demand.

The model is multiplicative: a pair's level times the seasonal index of its department
and ISO week. An index from few series is noisy, so it is shrunk towards the
index of all departments. Recent weeks weigh more in a pair's level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.segmentation import materialize
from demandlens.sources.schemas import PAIR_KEYS

#: Rows of a department's own week that weigh as much as the index of all departments.
SHRINK_ROWS = 100
HALF_LIFE_WEEKS = 26
LEAD_WEEKS, SAFETY_FACTOR = 2, 1.645
LEAST_ORDER = 0.01


def fit_levels(series: DataFrame, shrink_rows: int = SHRINK_ROWS,
               half_life_weeks: int = HALF_LIFE_WEEKS) -> tuple[DataFrame, DataFrame]:
    """Fit the model on pairs with ``weeks``, an array of Date and Weekly_Sales (no NULL sales).

    Returns ``series`` with a ``level`` instead of ``weeks``, and the ``season`` of each department: an array with the
    index of every ISO week. The row without a Dept is for departments without an own index. Pairs whose mean is not
    positive have a level but no say in the seasons. A pair without weeks takes the mean level of its department, or else of all
    pairs. Series stay whole, so they are never shuffled. Both tables are saved, as forecasts read them several times.
    """
    total = F.aggregate("weeks", F.lit(0.0), lambda s, w: s + w["Weekly_Sales"])
    mean = total / F.size("weeks")
    # A mean beside inline() would be computed anew for every week.
    rows = series.where(F.size("weeks") > 0).select("Dept", "weeks", mean.alias("mean")).where("mean > 0").select("Dept", "mean", F.inline("weeks"))
    weeks = materialize(rows.groupBy("Dept", F.weekofyear("Date").alias("week")).agg(
        F.sum("Weekly_Sales").alias("y"), F.sum("mean").alias("mean"), F.count("*").alias("n")))
    every = weeks.groupBy("week").agg((F.sum("y") / F.sum("mean")).alias("chain"))
    prior = shrink_rows * F.col("mean") / F.col("n")
    own = weeks.join(every, "week").select("Dept", "week", ((F.col("y") + prior * F.col("chain")) / (F.col("mean") + prior)).alias("season"))
    by_week = lambda value: F.map_from_entries(F.collect_list(F.struct("week", value)))  # at most 53 entries
    chain = every.agg(by_week("chain").alias("chain"))
    depts = own.groupBy("Dept").agg(by_week("season").alias("own")).unionByName(
        series.sparkSession.range(1).select(F.lit(None).cast("int").alias("Dept"), F.lit(None).cast("map<int,double>").alias("own")))
    season = F.transform(F.sequence(F.lit(1), F.lit(53)), lambda w: F.coalesce(F.try_element_at("own", w), F.try_element_at("chain", w), F.lit(1.0)))
    seasons = materialize(depts.crossJoin(F.broadcast(chain)).select("Dept", season.alias("season")).coalesce(1))

    last = F.array_max("weeks.Date")
    weight = lambda w: F.pow(F.lit(0.5), F.datediff("last", w["Date"]) / 7 / half_life_weeks)
    sums = F.aggregate("weeks", F.struct(F.lit(0.0).alias("y"), F.lit(0.0).alias("season")), lambda s, w: F.struct(
        (s["y"] + w["Weekly_Sales"] * weight(w)).alias("y"), (s["season"] + season_of(w["Date"]) * weight(w)).alias("season")))
    kept = [c for c in series.columns if c != "weeks"]
    levels = materialize(with_season(series.withColumn("last", last), seasons).select(*kept, F.when(F.size("weeks") > 0, F.struct(
        sums.alias("sums"), mean.alias("mean"))).alias("fit")).select(*kept, F.coalesce(F.try_divide("fit.sums.y", "fit.sums.season"), "fit.mean").alias("level")))
    dept = levels.groupBy("Dept").agg(F.avg("level").alias("dept_level"))
    whole = levels.agg(F.avg("level").alias("any_level"))
    return levels.join(F.broadcast(dept), "Dept", "left").crossJoin(F.broadcast(whole)).select(
        *kept, F.coalesce("level", "dept_level", "any_level", F.lit(0.0)).alias("level")), seasons


def with_season(rows: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add the ``season`` of each row's Dept, from a table of one row per department."""
    chain = seasons.where("Dept is null").select(F.col("season").alias("chain"))
    return rows.join(F.broadcast(seasons.where("Dept is not null")), "Dept", "left").crossJoin(F.broadcast(chain)).withColumn(
        "season", F.coalesce("season", "chain")).drop("chain")


def season_of(date: Column) -> Column:
    """The index of a date's ISO week in the column ``season``."""
    return F.get("season", F.weekofyear(date) - 1)


def forecast(levels: DataFrame, seasons: DataFrame) -> DataFrame:
    """One row with ``forecast`` per week of ``ahead``, an array of Date and Weekly_Sales that each pair of ``levels`` has."""
    weeks = with_season(levels, seasons).select(*PAIR_KEYS, "level", "season", F.inline("ahead"))
    return weeks.select(*PAIR_KEYS, "Date", "Weekly_Sales", (F.col("level") * season_of(F.col("Date"))).alias("forecast"))


def demand(sales: Column | str = "Weekly_Sales") -> Column:
    """Demand of a week in sales value: returns are not demand."""
    return F.greatest(sales, F.lit(0.0))


def stock_policy(panel: DataFrame, lead_weeks: int = LEAD_WEEKS, safety_factor: float = SAFETY_FACTOR) -> DataFrame:
    """Safety stock, reorder point and order-up-to level per pair, with a review every week.

    The order-up-to level also covers the week until the next review. A pair with
    fewer than two weeks of sales has no spread and so no levels.
    """
    x = F.when(F.col("Weekly_Sales").isNotNull(), demand())
    # Merged partial spreads of equal values are not exactly 0.
    std = F.when(F.min(x) == F.max(x), F.when(F.count(x) > 1, 0.0)).otherwise(F.stddev_samp(x))
    stats = panel.groupBy(*PAIR_KEYS).agg(F.count(x).alias("n_weeks"), F.avg(x).alias("mean_demand"), std.alias("std_demand"))
    safety = lambda weeks: F.col("std_demand") * safety_factor * weeks ** 0.5
    return stats.select(
        *PAIR_KEYS, "n_weeks", "mean_demand", "std_demand", safety(lead_weeks).alias("safety_stock"),
        (F.col("mean_demand") * lead_weeks + safety(lead_weeks)).alias("reorder_point"),
        (F.col("mean_demand") * (lead_weeks + 1) + safety(lead_weeks + 1)).alias("order_up_to"))


def simulate_stock(weeks: DataFrame, policy: DataFrame) -> DataFrame:
    """Play each pair's policy through its weeks, in date order.

    Stock starts at the order-up-to level. Every week it first serves demand (what is missing is lost), then the
    order of two weeks before arrives, then the pair orders up to its level if stock and open orders are below
    the reorder point. Amounts under ``LEAST_ORDER`` count as nothing. A pair's weeks are one bounded array, and
    the week-by-week state is folded over it.
    """
    series = weeks.where("Weekly_Sales is not null").groupBy(*PAIR_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("Date", demand().alias("demand")))).alias("weeks"))
    rows = series.join(policy.where("order_up_to is not null").select(*PAIR_KEYS, "reorder_point", "order_up_to"), PAIR_KEYS)
    zero, none = F.lit(0.0), F.lit(0).cast("long")
    fields = ["stock", "ordered", "arriving", "lost", "n_short", "n_orders", "stock_sum"]
    state = lambda *values: F.struct(*[v.alias(name) for v, name in zip(values, fields)])

    def week(s: Column, w: Column) -> Column:
        missing = F.greatest(w["demand"] - s["stock"], zero)
        short = missing >= LEAST_ORDER
        left = F.greatest(s["stock"] - w["demand"], zero)
        held = left + s["arriving"] + s["ordered"]
        order = F.when(held < F.col("reorder_point") + LEAST_ORDER, F.greatest(F.col("order_up_to") - held, zero)).otherwise(zero)
        return state(left + s["arriving"], order, s["ordered"], s["lost"] + F.when(short, missing).otherwise(zero),
                     s["n_short"] + short.cast("long"), s["n_orders"] + (order >= LEAST_ORDER).cast("long"), s["stock_sum"] + left)

    played = rows.select(*PAIR_KEYS, "weeks", F.aggregate("weeks", state(F.col("order_up_to"), zero, zero, zero, none, none, zero), week).alias("end"))
    total = F.aggregate("weeks", zero, lambda n, w: n + w["demand"])
    return played.select(*PAIR_KEYS, F.size("weeks").cast("long").alias("n_weeks"), total.alias("demand"), F.col("end.lost").alias("lost_demand"),
                         (1 - F.try_divide(F.col("end.lost"), total)).alias("fill_rate"), "end.n_short", "end.n_orders",
                         (F.col("end.stock_sum") / F.size("weeks")).alias("mean_stock"))
