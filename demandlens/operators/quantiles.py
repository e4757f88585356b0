"""Exact and approximate quantiles that scale to very large groups.

Exact quantiles follow the linear-interpolation definition: with ``n`` values
sorted ascending (0-based), the quantile at ``p`` sits at position
``pos = p * (n - 1)`` and interpolates between the values at ranks
``floor(pos)`` and ``ceil(pos)``.

``F.percentile`` computes this by gathering every distinct value of a group
into one aggregation buffer, so a global median over a fact table ends up in a
single task. :func:`exact_quantiles` instead finds the needed ranks with a
distributed selection:

1. aggregate to distinct ``(group, value)`` with a multiplicity (map-side
   partial aggregation collapses repeated values, however hot);
2. range-partition those rows on ``(group, value)``; each partition-group
   block covers a contiguous value interval, and a small per-block table of
   counts gives every block's starting rank;
3. attach every wanted rank to the block that holds it, rescan only those
   blocks' values, and take running counts inside each block (bounded by the
   block size, not by the group size);
4. interpolate.

Every step is a DataFrame operation; the only tables that are not
fact-sized are the per-block and per-target tables, whose size is bounded by
(number of groups + number of partitions) and (number of groups x 2 x number
of probabilities).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_V = "_q_value"
_W = "_q_weight"


def _rk(b: str) -> str:
    return f"_q_key_{b}"


def _keys_equal(left: DataFrame, right: DataFrame, by: Sequence[str]) -> Column | None:
    """Null-safe equality of the group keys; ``right`` carries renamed keys."""
    cond = None
    for b in by:
        term = left[b].eqNullSafe(right[_rk(b)])
        cond = term if cond is None else cond & term
    return cond


def _with_renamed_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({b: _rk(b) for b in by}) if by else df


def _and(a: Column | None, b: Column) -> Column:
    return b if a is None else a & b


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    by: Sequence[str] = (), num_blocks: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Returns one row per group that has at least one non-null value: the
    ``by`` columns plus one double column per entry of ``probs`` (output
    name -> probability in [0, 1]). NULL group keys form their own group.

    Meant for groups of any size, up to some hundred thousand of them. For millions of
    short series, use :func:`demandlens.operators.stats.series_stats`.
    """
    by = list(by)
    names = list(probs)
    spark = df.sparkSession
    blocks_n = num_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    vals = (df.select(*[F.col(b) for b in by], F.col(value).cast("double").alias(_V))
            .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V))))
    dist = vals.groupBy(*by, _V).agg(F.count(F.lit(1)).alias(_W))

    # Per-block counts and value intervals over a range partitioning, and the
    # starting rank of every block within its group. Blocks are identified by
    # their value interval, so a later rescan does not depend on how the
    # sampled range bounds fell.
    blocks = (dist.repartitionByRange(blocks_n, *[F.col(b) for b in by], F.col(_V))
              .withColumn("_q_pid", F.spark_partition_id())
              .groupBy("_q_pid", *by)
              .agg(F.sum(_W).alias("_q_bw"), F.min(_V).alias("_q_lo"), F.max(_V).alias("_q_hi"))
              .drop("_q_pid"))
    order = Window.partitionBy(*by).orderBy("_q_lo")
    blocks = (blocks
              .withColumn("_q_start", F.coalesce(
                  F.sum("_q_bw").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .withColumn("_q_n", F.sum("_q_bw").over(Window.partitionBy(*by))))

    # Every wanted rank (two per probability), kept on the block that holds it.
    prob_array = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(probs[name])).alias("p"))
        for name in names])
    wanted = (blocks.select(*by, "_q_lo", "_q_hi", "_q_start", "_q_bw", "_q_n",
                            F.explode(prob_array).alias("_q_t"))
              .withColumn("_q_name", F.col("_q_t.name"))
              .withColumn("_q_pos", F.col("_q_t.p") * (F.col("_q_n") - 1))
              .withColumn("_q_r0", F.floor("_q_pos"))
              .withColumn("_q_r1", F.ceil("_q_pos"))
              .withColumn("_q_e", F.explode(F.array(
                  F.struct(F.lit(0).alias("role"), F.col("_q_r0").alias("r")),
                  F.struct(F.lit(1).alias("role"), F.col("_q_r1").alias("r")))))
              .withColumn("_q_role", F.col("_q_e.role"))
              .withColumn("_q_r", F.col("_q_e.r"))
              .where((F.col("_q_r") >= F.col("_q_start"))
                     & (F.col("_q_r") < F.col("_q_start") + F.col("_q_bw")))
              .select(*by, "_q_lo", "_q_hi", "_q_start", "_q_name", "_q_pos", "_q_r0", "_q_r1",
                      "_q_role", "_q_r"))

    # Rescan only the blocks holding a wanted rank; the running count runs per
    # wanted rank over one block, never over a whole group.
    w_r = _with_renamed_keys(wanted, by)
    # A few rows per group; a shuffle by group would bring a whole group into one task.
    w_side = F.broadcast(w_r)
    in_block = dist.join(
        w_side,
        on=_and(_keys_equal(dist, w_r, by),
                (F.col(_V) >= F.col("_q_lo")) & (F.col(_V) <= F.col("_q_hi"))),
        how="inner").drop(*[_rk(b) for b in by])
    running = Window.partitionBy(*by, "_q_name", "_q_role").orderBy(_V).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end_rank = F.col("_q_start") + F.sum(_W).over(running)
    hits = (in_block.withColumn("_q_end", end_rank)
            .where((F.col("_q_r") < F.col("_q_end")) & (F.col("_q_r") >= F.col("_q_end") - F.col(_W))))

    aggs = []
    for i, name in enumerate(names):
        mine = F.col("_q_name") == name
        aggs += [
            F.max(F.when(mine & (F.col("_q_role") == 0), F.col(_V))).alias(f"_q_v0_{i}"),
            F.max(F.when(mine & (F.col("_q_role") == 1), F.col(_V))).alias(f"_q_v1_{i}"),
            F.max(F.when(mine, F.col("_q_pos"))).alias(f"_q_pos_{i}"),
            F.max(F.when(mine, F.col("_q_r0"))).alias(f"_q_r0_{i}"),
            F.max(F.when(mine, F.col("_q_r1"))).alias(f"_q_r1_{i}"),
        ]
    picked = hits.groupBy(*by).agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        v0, v1 = F.col(f"_q_v0_{i}"), F.col(f"_q_v1_{i}")
        pos, r0, r1 = F.col(f"_q_pos_{i}"), F.col(f"_q_r0_{i}"), F.col(f"_q_r1_{i}")
        # v0 + (v1 - v0) * t is exact when both values are equal, so repeated
        # values give repeated quantiles (bin edges then merge as they should).
        outs.append(F.when(r0 == r1, v0).otherwise(v0 + (v1 - v0) * (pos - r0)).alias(name))
    return picked.select(*by, *outs)


GRID = 400


def sketched_quantiles(value: str, probs: Mapping[str, float], accuracy: int = 10000) -> tuple[list[Column], list[Column]]:
    """Aggregates of one mergeable sketch per group, and the interpolated quantiles to read from them.

    ``percentile_approx`` is asked once for an even grid of quantiles. With ``n``
    values in a group, the value at 0-based rank ``r`` is the grid entry
    ``ceil((r + 0.5) * GRID / n)``; a quantile interpolates between the ranks
    around ``p * (n - 1)`` as the exact form does. The rule is the same for every
    group size, and a group's memory is bounded by ``accuracy``.
    """
    x = F.col(value).cast("double")
    x = F.when(~F.isnan(x), x)
    sketch = [F.count(x).alias("_q_n"), F.percentile_approx(x, [i / GRID for i in range(GRID + 1)], accuracy).alias("_q_grid")]
    n = F.col("_q_n")

    def at(rank: Column) -> Column:
        return F.get("_q_grid", F.least(F.ceil(F.try_divide((rank + 0.5) * GRID, n)), F.lit(GRID)).cast("int"))

    outs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (n - 1)
        low, high = at(F.floor(pos)), at(F.ceil(pos))
        outs.append((low + (high - low) * (pos - F.floor(pos))).alias(name))
    return sketch, outs


def approx_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate interpolated quantiles per group that has values (see :func:`sketched_quantiles`)."""
    sketch, outs = sketched_quantiles(value, probs, accuracy)
    found = df.groupBy(*by).agg(*sketch)
    return (found.where("_q_n > 0") if by else found).select(*by, *outs)


def attach_row(df: DataFrame, one_row: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    The row is computed once as a scalar subquery and inlined as a constant,
    so no join is planned. ``one_row`` must produce at most one row (a global
    aggregate); with none, the columns are NULL.
    """
    cols = list(cols or one_row.columns)
    packed = one_row.select(F.struct(*[F.col(c) for c in cols]).alias("_s")).scalar()
    return df.withColumn("_attached", packed).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_attached.{c}").alias(c) for c in cols])


def join_by_keys(left: DataFrame, right: DataFrame, by: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Join two per-group tables on null-safe group keys (or attach a row)."""
    by = list(by)
    if not by:
        return attach_row(left, right)
    r = _with_renamed_keys(right, by)
    return left.join(r, on=_keys_equal(left, r, by), how=how).drop(*[_rk(b) for b in by])
