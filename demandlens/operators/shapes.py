"""Group series by the shape of their year."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.segmentation import materialize
from demandlens.sources.schemas import PAIR_KEYS

GROUPS = 6
STARTS = 16


def year_shapes(rows: DataFrame, x: str = "Weekly_Sales", least_rows: int = 52) -> DataFrame:
    """Each pair's twelve monthly means over their own mean, in an array ``shape``.

    Pairs with fewer rows, without a month, or whose mean is not positive are left out.
    """
    months = F.array(*[F.avg(F.when(F.month("Date") == m, F.col(x))) for m in range(1, 13)])
    pairs = rows.groupBy(*PAIR_KEYS).agg(F.count(x).alias("n"), months.alias("months"))
    mean = F.aggregate("months", F.lit(0.0), lambda total, m: total + m) / 12  # NULL if a month is missing
    return pairs.where(F.col("n") >= least_rows).withColumn("mean", mean).where("mean > 0").select(
        *PAIR_KEYS, F.transform("months", lambda m: m / F.col("mean")).alias("shape"))


def group_shapes(shapes: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """Put every pair into one of ``groups`` groups of similar shapes, numbered from 1, the largest first.

    k-means runs from several starts until no centre moves; the tightest result counts. ``distance`` is measured to the
    mean shape of the pair's group.
    """
    saved = materialize(shapes).withColumn("features", array_to_vector("shape"))
    if saved.isEmpty():
        return saved.select(*PAIR_KEYS, F.lit(0).alias("shape_group"), F.lit(0.0).alias("distance"))
    fit = lambda seed: KMeans(k=groups, seed=seed, maxIter=200, tol=0.0, initSteps=5).fit(saved)
    with ThreadPoolExecutor(8) as pool:  # each fit is a row of short Spark jobs
        models = list(pool.map(fit, range(starts)))
    placed = min(models, key=lambda m: m.summary.trainingCost).transform(saved).select(*PAIR_KEYS, "shape", "prediction")
    centres = placed.groupBy("prediction").agg(F.count("*").alias("n"), F.array(*[F.avg(F.col("shape")[m]) for m in range(12)]).alias("centre"))
    order = {r.prediction: i for i, r in enumerate(sorted(centres.select("prediction", "n").collect(), key=lambda r: (-r.n, r.prediction)), 1)}
    number = F.create_map(*[F.lit(v) for pair in order.items() for v in pair])[F.col("prediction")]
    gap = F.aggregate(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)
    return placed.join(F.broadcast(centres), "prediction").select(  # one row per group
        *PAIR_KEYS, number.alias("shape_group"), F.sqrt(gap).alias("distance"))
