"""Mix sources to target weights by Sainte-Laguë apportionment.

Sources share a number of words by weight, but none beyond what its repeats allow.
The mix consists of blocks of equal size. They go to the sources by highest quotient
(target divided by 1, 3, 5, ...), so every source has an integer quota near its target, and
so has every shard, as shards take the blocks in that order. The blocks with a quotient above any value are
the targets divided by it, rounded: so quotas follow without listing blocks, and blocks can be small enough for the smallest source.
A source fills its blocks from its documents in a seeded random order, starting again after
the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import running_totals, saved, table

WEIGHTS = (5, 2, 1)
#: The mix has at least this many blocks, and every source at least ``LEAST_BLOCKS``, unless a block is one word.
BLOCKS, LEAST_BLOCKS = 10_000, 50
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Words that each source (one row with ``source`` and ``source_size``) gives to the mix.

    Weights go to the sources by name, null last, and repeat. The mix has ``share`` times all words. A source
    stops at ``repeats`` times its size; what it can't give is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    every = Window.partitionBy()
    full = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * repeats).withColumn("fill", F.col("cap") / F.col("weight"))
    # Sources reach their caps in the order of cap / weight; the level is what one unit of weight gets in the end.
    before = Window.orderBy("fill", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return full.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(every)).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def block_quotas(targets: DataFrame, blocks: int = BLOCKS, shards: int = 16) -> DataFrame:
    """Add ``block`` (words in each block) and ``upto``: the source's blocks in the shards up to each one, the last being all.

    A source wins its k-th block (from 0) with the quotient target / (2k + 1), so target / 2q of its blocks, rounded, have
    a quotient of q or more. Each shard takes all blocks down to a lower q than the one before it; the last stops at half a block.
    """
    every = Window.partitionBy()  # one row per source
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(every) / LEAST_BLOCKS
    block = F.greatest(F.floor(F.least(F.sum("target").over(every) / blocks, least)), F.lit(1))
    quota = lambda shard: F.floor(F.col("target") * shard / (F.col("block") * shards) + 0.5)
    return targets.withColumn("block", F.coalesce(block, F.lit(1))).withColumn("upto", F.transform(F.sequence(F.lit(1), F.lit(shards)), quota))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                share: float = 1.5, repeats: float = 2.0, blocks: int = BLOCKS, shards: int = 16, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes, repeats included.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target``, ``taken`` and ``shards``: the shard of the document's first
    copy, of its second and so on, the last of which may be cut. A copy goes where its first word falls. A source's taken words are those
    in its blocks, but no more than ``repeats`` times its size. A null or wordless text has size 0 and gives nothing; rows
    without a source are a source of their own. The same rows and ``seed`` give the same mix. Rows with the same id and
    source follow each other; those without an id count as one id. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).withColumn(
        "order", F.xxhash64(F.lit(seed), "id"))
    placed = saved(running_totals(sized.withColumn("named", F.col("source").isNotNull()), ["named", "source", "order", "id"], {"start": "size"}, "mix"), "mix")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("start").alias("first"))
    targets = saved(source_targets(sources.select("source", "source_size"), weights, share, repeats), "targets")
    plan = block_quotas(targets, blocks, shards).join(
        sources.select(F.col("source").alias("first_source"), "first"), F.col("source").eqNullSafe(F.col("first_source"))).select(
        F.col("source").alias("plan_source"), "source_size", "target", "first", "block", "upto",
        F.least(F.element_at("upto", -1) * F.col("block"), F.floor(F.col("source_size") * repeats)).cast("long").alias("words"))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    at = F.col("start") - F.col("first")
    whole = F.floor(F.col("words") / F.greatest("source_size", F.lit(1)))
    rest = F.col("words") - whole * F.col("source_size")
    taken = whole * F.col("size") + F.greatest(F.least(rest - at, F.col("size")), F.lit(0))
    copies = F.ceil((F.col("words") - at) / F.col("source_size"))
    shard_at = lambda word: F.size(F.filter("upto", lambda blocks: blocks * F.col("block") <= word))
    placed_in = F.when((F.col("size") > 0) & (F.col("words") > at), F.transform(
        F.sequence(F.lit(0).cast("long"), copies - 1), lambda copy: shard_at(at + copy * F.col("source_size"))))
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.coalesce(placed_in, F.array().cast("array<int>")).alias("shards"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources, weighted 5, 2 and 1 in turn, takes from every document, and their shards."""
    return mix_sources(table(spark, folder, "documents"))
