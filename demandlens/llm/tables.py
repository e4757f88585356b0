"""Helpers that keep the text operators safe on skewed and unbounded tables."""

from __future__ import annotations

import gc
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.session import fresh_dir, join_path

HEAVY_KEYS = 1000
#: Spark holds a row group of a Parquet file when it writes it, and up to one when it reads it. By default it also looks at its size
#: only after 100 rows, which may be hundreds of megabytes of long texts or index slices.
SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def text_bytes(df: DataFrame, text: str) -> int:
    """Total UTF-8 bytes of a text column, to size groups by."""
    return df.agg(F.sum(F.octet_length(text))).first()[0] or 0


_recorders: list[list[str]] = []


@contextmanager
def recorded(made: list[str]) -> Iterator[None]:
    """Add the folder of every table that :func:`saved` writes inside the block to ``made``."""
    _recorders.append(made)
    try:
        yield
    finally:
        _recorders.remove(made)


@contextmanager
def short_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Pass about ``size`` bytes at once between Spark and Python in jobs that run inside the block.

    Every task holds several copies of a batch, so by default long texts take much memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def remove(spark: SparkSession, made: list[str]) -> None:
    """Remove recorded tables, whose readers have all finished, and empty the list.

    Spark removes the shuffle files of finished work once its plans are collected, so this asks for that too.
    """
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    made.clear()
    gc.collect()
    spark._jvm.System.gc()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives every later
    step the same rows.
    """
    path = fresh_dir(df.sparkSession, name)
    for made in _recorders:
        made.append(path)
    df.write.options(**SMALL_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(left: DataFrame, right: DataFrame, key: str, n: str, rows: int) -> DataFrame:
    """Inner join on ``key``, unique in ``right``, however hot a key is.

    ``right`` says in column ``n`` how many rows of ``left`` carry its key, and
    ``left`` has ``rows`` rows. A key with over a thousandth of them is heavy:
    at most 1,000 such keys exist, so those are broadcast; the others shuffle.
    """
    heavy = F.col(n) * HEAVY_KEYS > rows
    hot = F.broadcast(right.where(heavy))
    rest = left.join(F.broadcast(right.where(heavy).select(key)), key, "left_anti")
    return left.join(hot, key).unionByName(rest.join(right.where(~heavy), key))


def running_totals(df: DataFrame, order: Sequence[str], sums: dict[str, str], name: str) -> DataFrame:
    """Add exclusive running totals of columns over a global sort order.

    ``sums`` maps each new column to the column it adds up. ``order`` must
    identify a row. Rows are range-partitioned and saved; one small table has
    the totals per partition, and windows run inside partitions only, so no
    task sees more than its range.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_{new}") for new, c in sums.items()]).select(
        "_part", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(starts), "_part")  # one row per partition
    return out.select(*df.columns, *[
        (F.col(f"_{new}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(new) for new, c in sums.items()])
