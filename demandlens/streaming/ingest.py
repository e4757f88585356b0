"""Structured Streaming jobs over a folder that receives sales export files.

Both jobs keep their progress in a checkpoint folder and write each
micro-batch into a new ``batch=<id>/attempt=<id>`` folder; nothing is ever
deleted. A micro-batch that is replayed after a stop has the same id and the
same input files (as recorded in the checkpoint's offset log), so every
attempt of a batch holds the same rows, and readers keep only the newest
attempt of each batch: every input row lands exactly once.

* :func:`run_sales_ingest` appends parsed sales rows to a table and puts rows
  with an unparseable Date into a quarantine table with their raw text.
* :func:`run_weekly_totals` keeps running totals per week in the streaming
  state store; each batch emits the updated weeks, and the current table is
  the latest emitted row of every week.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlens.operators.prepare import SALES_FLAG, parse_sales
from demandlens.session import join_path, output_root
from demandlens.sources.readers import bind_schema
from demandlens.sources.schemas import DEPT_SALES_SCHEMA
from demandlens.sources.writers import new_version_id

SALES_FILES = "dept_sales*.parquet"
SALES_COLUMNS = ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"]


def file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet", file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows from export files arriving in ``source``, bound to ``schema`` by name."""
    reader = spark.readStream.format(fmt)
    if fmt == "csv":
        text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
        reader = reader.option("header", True).schema(text_schema)
    else:
        reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_schema(reader.load(source), schema, from_text=(fmt == "csv"))


def sales_file_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      file_glob: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Raw sales rows from files arriving in ``source``."""
    return file_stream(spark, source, DEPT_SALES_SCHEMA, fmt, file_glob, max_files_per_trigger)


def batch_path(base: str, batch_id: int) -> str:
    return join_path(base, f"batch={batch_id}", f"attempt={new_version_id()}")


def newest_attempts(rows: DataFrame) -> DataFrame:
    """Rows of the newest attempt of every batch (partition columns dropped).

    There is one choice per batch. It is broadcast, as a shuffle by batch would put all rows of a batch into one task.
    """
    chosen = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(chosen), on=["batch", "attempt"], how="left_semi")


def run_sales_ingest(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str,
                     checkpoint: str, fmt: str = "parquet", file_glob: str | None = None,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) the ingestion query; returns the StreamingQuery."""
    parsed = parse_sales(sales_file_stream(spark, source, fmt, file_glob, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("Date").isNotNull()).select(
            "Store", "Dept", "Date", "Weekly_Sales", F.col(SALES_FLAG).alias("IsHoliday"))
        rejected = batch.where(F.col("Date").isNull()).select(
            "Store", "Dept", "Date_raw", "Weekly_Sales", F.col(SALES_FLAG).alias("IsHoliday"))
        valid.write.mode("errorifexists").parquet(batch_path(table_dir, batch_id))
        rejected.write.mode("errorifexists").parquet(batch_path(quarantine_dir, batch_id))

    writer = (parsed.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested sales table: every batch folder, without the batch id."""
    return newest_attempts(spark.read.parquet(table_dir)).select(*SALES_COLUMNS)


def run_weekly_totals(spark: SparkSession, source: str, totals_dir: str, checkpoint: str,
                      fmt: str = "parquet", file_glob: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) the running weekly totals query."""
    parsed = parse_sales(sales_file_stream(spark, source, fmt, file_glob, max_files_per_trigger))
    totals = (parsed.where(F.col("Date").isNotNull())
              .groupBy("Date")
              .agg(F.coalesce(F.sum("Weekly_Sales"), F.lit(0.0)).alias("total_sales"),
                   F.count(F.lit(1)).alias("n_rows")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(batch_path(totals_dir, batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_weekly_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Current totals: for each Date, the row of the latest batch that updated it."""
    rows = newest_attempts(spark.read.parquet(totals_dir))
    latest = rows.groupBy("Date").agg(
        F.max_by(F.struct("total_sales", "n_rows"), F.col("batch")).alias("_t"))
    return latest.select("Date", "_t.total_sales", F.col("_t.n_rows").cast("long").alias("n_rows"))


#: Files per micro-batch; the rest follows in the next ones.
FILES_PER_BATCH = 1000


def progress_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job's output and progress: always the same for one source."""
    return join_path(output_root(spark), f"{job}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def sales_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales export of ``data_dir`` as a stream; return the table.

    The export is a file or a folder of part files. The job processes everything
    available and stops. Its tables and its progress lie under the output folder,
    so the next call for the same source only reads files that are new.
    """
    base = progress_dir(spark, "sales-ingest", data_dir)
    table, quarantine = join_path(base, "sales"), join_path(base, "quarantine")
    q = run_sales_ingest(spark, join_path(data_dir, SALES_FILES), table, quarantine,
                         join_path(base, "checkpoint"), max_files_per_trigger=FILES_PER_BATCH)
    q.awaitTermination()
    return read_ingested(spark, table)


def weekly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weekly totals over the sales export of ``data_dir``.

    Keeps its progress like :func:`sales_ingest_stream`.
    """
    base = progress_dir(spark, "weekly-totals", data_dir)
    totals = join_path(base, "totals")
    q = run_weekly_totals(spark, join_path(data_dir, SALES_FILES), totals, join_path(base, "checkpoint"),
                          max_files_per_trigger=FILES_PER_BATCH)
    q.awaitTermination()
    return read_weekly_totals(spark, totals)


SALES_INGEST_SQL = """
SELECT Store, Dept, CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) AS Date,
       CASE WHEN isnan(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS Weekly_Sales, IsHoliday
FROM dept_sales
WHERE regexp_matches(Date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
  AND try_strptime(Date, '%d/%m/%Y') IS NOT NULL"""

WEEKLY_TOTALS_SQL = """
SELECT Date, coalesce(sum(Weekly_Sales), 0.0) AS total_sales, CAST(count(*) AS BIGINT) AS n_rows
FROM (""" + SALES_INGEST_SQL + """) GROUP BY Date"""
