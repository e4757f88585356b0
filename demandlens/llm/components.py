"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.tables import join_counted, saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has columns ``a`` and ``b``; the result has one row (``id``,
    ``component``) for each id with a link to another, except that the smallest
    id of a component is left out. Each round points every node's larger, then
    smaller neighbours at its smallest one, until only stars are left. Rounds
    grow with the logarithm of the longest chain. Every step of a round is written, as the
    next one reads it several times: its plan would otherwise hold them all as often.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
                  .distinct(), "links")
    before = None
    while True:
        n, state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if not n or (n, state) == before:
            return edges
        before = n, state
        both = edges.union(edges.select("component", "id")).toDF("node", "other")
        low = saved(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"), F.count("*").alias("n")), "lowest")
        larger = saved(join_counted(both, low, "node", "n", 2 * n).where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other")).distinct(), "links")
        low = saved(larger.groupBy("node").agg(F.min("other").alias("low"), F.count("*").alias("n")), "lowest")
        smaller = join_counted(larger, low, "node", "n", n).where("other <> low").select("other", "low")
        edges = saved(smaller.union(low.select("node", "low")).toDF("id", "component").distinct(), "links")
