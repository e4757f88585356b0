"""Split a table into shards of equal bytes that hold similar rows: a k-d tree.

Each step takes every part of the tree, picks the metadata column along which its rows
spread most, and cuts the part at the weighted median, until a part is one shard. Readers
that filter on these columns then need few shards.

Rows with equal texts have one place in the tree, next to each other. Such a group is only cut where
a median falls inside it, so at most ``shards`` - 1 groups are in more than one shard, however large they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import join_counted, running_totals, saved, table


def numbered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text columns by the numbers of their distinct values in sorted order."""
    total = rows.count()
    for c in columns:
        values = running_totals(rows.groupBy(c).agg(F.count("*").alias("n"), F.lit(1).alias("one")), [c], {"number": "one"}, "values")
        rows = join_counted(rows, values.select(c, "n", F.col("number").cast("double").alias("number")), c, "n", total).drop(c, "n").withColumnRenamed("number", c)
    return rows


def _widest(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """For every part, the dimension with the largest share of that dimension's whole range."""
    spread = lambda d: F.max(d) - F.min(d)
    whole = rows.agg(*[spread(d).alias(d) for d in dimensions]).first()
    width = F.array(*[F.struct((spread(d) / (whole[d] or 1.0)).alias("width"), F.lit(-i).alias("first")) for i, d in enumerate(dimensions)])
    return rows.groupBy("shard", "shards").agg(F.sum("size").alias("part_size"), F.array_max(width)["first"].alias("widest"))


def kd_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, salt: Sequence[str] = ("key", "id")) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to rows with a ``size``, which stay whole.

    ``salt`` columns identify a row and order those with equal values. The number of tree levels is the
    logarithm of ``shards``; each sorts the rows once.
    """
    out = rows.withColumn("shard", F.lit(0)).withColumn("shards", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        parts = _widest(out, dimensions)  # at most one row per shard
        value = F.element_at(F.array(*dimensions), 1 - F.col("widest"))
        placed = running_totals(out.join(F.broadcast(parts), ["shard", "shards"]).withColumn("value", value),
                                ["shard", "value", *salt], {"before": "size"}, "shards")
        starts = placed.groupBy("shard").agg(F.min("before").alias("start"))
        left = F.floor(F.col("shards") / 2).cast("int")
        middle = F.col("before") - F.col("start") + F.col("size") / 2
        right = (F.col("shards") > 1) & (middle >= F.col("part_size") * left / F.col("shards"))
        out = placed.join(F.broadcast(starts), "shard").select(
            *rows.columns, (F.col("shard") + F.when(right, left).otherwise(0)).alias("shard"),
            F.when(F.col("shards") == 1, 1).when(right, F.col("shards") - left).otherwise(left).alias("shards"))
    return out.drop("shards")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    dimensions: Sequence[str] = ("source", "lang")) -> DataFrame:
    """Put every row into a shard of nearly equal bytes.

    A row weighs the UTF-8 bytes of its text (null: none) plus 1. The tree's dimensions are the text's size and the
    ``dimensions`` columns. Returns ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in each shard, by id).
    Other columns are ignored. Rows without an id come first in their shard; repeated ids each have a slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), *[F.coalesce(F.col(d).cast("string"), F.lit("")).alias(f"d_{d}") for d in dimensions]), "rows")
    names = ["d_size", *[f"d_{d}" for d in dimensions]]
    parted = numbered(rows, names[1:])
    groups = parted.groupBy("key").agg(F.count("*").alias("n"), F.max("size").cast("double").alias("d_size"), *[F.min(d).alias(d) for d in names[1:]])
    placed = kd_shards(saved(join_counted(parted.select("id", "size", "text_crc32", "key"), groups, "key", "n", rows.count()).drop("n"), "rows"), names, shards)
    counted = running_totals(placed.select("id", "size", "text_crc32", "shard", F.lit(1).alias("one")), ["shard", "id"], {"number": "one"}, "slots")
    starts = counted.groupBy("shard").agg(F.min("number").alias("start"))
    return counted.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - F.col("start")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
