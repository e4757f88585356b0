"""Keep the weekly demand panel current while both exports arrive as files.

Each export has a stream of its own that appends its parsed rows to a table; a batch that
is replayed after a stop replaces its earlier attempt. The panel is built from both tables
when it is written. So no week is ever too late, it makes no difference which export arrives
first, and nothing grows in the memory of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators.panel import panel_of
from demandlens.operators.prepare import parse_features, valid_sales
from demandlens.plans.inputs import raw_tables
from demandlens.session import join_path, store_parts
from demandlens.sources.schemas import DEPT_SALES_SCHEMA, GRAIN_KEYS, STORE_FEATURES_SCHEMA
from demandlens.sources.writers import write_parquet
from demandlens.streaming.ingest import FILES_PER_BATCH, batch_path, file_stream, newest_attempts, progress_dir


def _follow(rows: DataFrame, folder: str) -> DataFrame:
    """Append the rows of files that are new since the last call; return all rows so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(batch_path(join_path(folder, "rows"), batch_id))

    rows.writeStream.foreachBatch(write).option("checkpointLocation", join_path(folder, "rows-checkpoint")).trigger(
        availableNow=True).start().awaitTermination()
    return newest_attempts(rows.sparkSession.read.parquet(join_path(folder, "rows"))).select(*rows.columns)


def update_panel(spark: SparkSession, sales_files: str, context_files: str, stores: DataFrame, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in new files of both exports and write the panel as it now stands.

    All progress lies below ``base``; a later call goes on from there, also after a stop in the middle of a batch.
    """
    sales = valid_sales(file_stream(spark, sales_files, DEPT_SALES_SCHEMA, max_files_per_trigger=files_per_batch))
    context = parse_features(file_stream(spark, context_files, STORE_FEATURES_SCHEMA, max_files_per_trigger=files_per_batch))
    sold = _follow(sales.select(*GRAIN_KEYS, "Weekly_Sales"), join_path(base, "sales"))
    panel = panel_of(sold, _follow(context, join_path(base, "context")), stores, store_parts(sold))
    return spark.read.parquet(write_parquet(panel, join_path(base, "panel")))


def demand_panel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly demand panel of ``data_dir``, kept current from call to call as files arrive."""
    return update_panel(spark, join_path(data_dir, "dept_sales*.parquet"), join_path(data_dir, "store_features*.parquet"),
                        raw_tables(spark, data_dir)["stores"], progress_dir(spark, "demand-panel", data_dir))
