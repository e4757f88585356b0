"""Spark session defaults and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job in the package: adaptive execution
# (runtime coalescing and skew-join splitting), UTC day arithmetic and no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "demandlens", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; the session's value is
    used as given. Only a local-mode session without one gets a fresh folder
    of its own, so that single-machine runs and tests work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for it")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandlens-ckpt-"))
    return sc.getCheckpointDir()


#: Sales rows that one task sorts and groups.
ROWS_PER_PART = 250_000


def store_parts(sales: DataFrame) -> int | None:
    """Into how many parts :func:`by_store` deals an export: more for a larger one, so that no task needs more memory or spills.

    None leaves the number to Spark, which merges parts until there is about one per core; that suits small exports.
    This only counts rows, which Parquet files state in their footers.
    """
    spark, parts = sales.sparkSession, -(-sales.count() // ROWS_PER_PART)
    if parts <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer parts than this, Spark would deal out the rows anew for a join.
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_store(df: DataFrame, parts: int | None) -> DataFrame:
    """Deal out rows by Store, for joins and groups that all have Store among their keys.

    Tables that are joined need the same number of ``parts`` (see :func:`store_parts`). By default Spark would shuffle again for a join on more keys than Store; the setting lets it
    use what is there. It changes no results.
    """
    df.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return df.repartition(parts, "Store") if parts else df.repartition("Store")


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by the jobs when no output path is given.

    ``spark.demandlens.outputDir`` names it; otherwise it sits inside the
    shared checkpoint folder.
    """
    configured = spark.conf.get("spark.demandlens.outputDir", None)
    if configured:
        return configured
    return join_path(checkpoint_dir(spark), "demandlens-output")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return join_path(checkpoint_dir(spark), f"{kind}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
