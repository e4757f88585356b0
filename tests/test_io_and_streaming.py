"""Round trips through the readers and writers, the export job's files, and
the streaming jobs across stops, restarts and a replayed micro-batch."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sql_checks import assert_rows_match, duck_for, data_dir
from demandlens.plans import quality
from demandlens.sources.readers import read_table
from demandlens.sources.schemas import DEPT_SALES_SCHEMA, STORE_FEATURES_SCHEMA
from demandlens.streaming import ingest


def test_csv_binds_by_header_name_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="demandlens-csv-")
    path = os.path.join(folder, "store_features.csv")
    # Made-up rows for the test; columns deliberately out of the declared order.
    with open(path, "w") as f:
        f.write("IsHoliday,Date,Store,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,"
                "CPI,Unemployment,Temperature,Fuel_Price\n")
        f.write("TRUE,05/02/2010,1,NA,,N/A,2.5,1d,211.1,8.1,42.3,2.57\n")
        f.write("False,12/02/2010,2,10,-3,0,NaN,abc,NA,,38.5,N/A\n")
    df = read_table(spark, path, STORE_FEATURES_SCHEMA)
    assert df.columns == [f.name for f in STORE_FEATURES_SCHEMA.fields]
    rows = df.orderBy("Store").collect()
    assert rows[0].IsHoliday is True and rows[1].IsHoliday is False
    assert rows[0].Store == 1 and rows[0].Temperature == 42.3 and rows[1].CPI is None
    assert rows[1].Fuel_Price is None and rows[1].Unemployment is None
    assert rows[0].MarkDown1 is None and rows[0].MarkDown4 == "2.5"


def test_absent_source_columns_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="demandlens-absent-")
    for name in ("dept_sales", "store_features", "stores"):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.drop("CPI").write.parquet(os.path.join(folder, f"{name}.parquet"))
    absent = [r for r in quality.source_export_report(spark, folder).collect() if not r.present]
    assert [(r.source, r.column, r.n_null, r.n_unusable) for r in absent] == [("store_features", "CPI", None, None)]
    # The export fills the absent column with nulls, so it still has all sixteen.
    assert all(r.present for r in quality.required_columns_check(spark, folder).collect())
    report = {r.check: r.n for r in quality.retail_quality_report(spark, folder).collect()}
    assert report["missing_required_columns"] == 1


def test_registered_streams_read_part_files_and_resume(spark):
    _, slices = _landing(3)
    folder = tempfile.mkdtemp(prefix="demandlens-parts-")
    table = os.path.join(folder, "dept_sales.parquet")
    os.makedirs(table)
    for i, rows in enumerate(slices):
        pq.write_table(rows, os.path.join(table, f"part-{i}.parquet"))
        so_far = spark.read.parquet(table)
        valid = ingest.parse_sales(so_far).where("Date is not null").count()
        assert ingest.sales_ingest_stream(spark, folder).count() == valid
        assert ingest.weekly_totals_stream(spark, folder).agg(F.sum("n_rows")).first()[0] == valid


def _landing(parts: int):
    """Split the sales export of the test tables into ``parts`` files."""
    folder = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    table = pq.read_table(os.path.join(folder, "dept_sales.parquet"))
    step = -(-table.num_rows // parts)
    slices = [table.slice(i * step, step) for i in range(parts)]
    return folder, slices


def _forget_last_commit(checkpoint: str) -> None:
    """Remove the last commit entry (and its checksum) of a query checkpoint,
    as if the query had stopped after writing that batch but before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_ingest_stream_survives_restart_and_replay(spark):
    folder, slices = _landing(3)
    base = tempfile.mkdtemp(prefix="demandlens-ingest-")
    landing, table, quarantine, ckpt = (os.path.join(base, n) for n in
                                        ("landing", "table", "quarantine", "ckpt"))
    os.makedirs(landing)

    def run():
        ingest.run_sales_ingest(spark, landing, table, quarantine, ckpt).awaitTermination()

    for i in range(2):
        pq.write_table(slices[i], os.path.join(landing, f"part-{i}.parquet"))
    run()
    pq.write_table(slices[2], os.path.join(landing, "part-2.parquet"))
    run()
    # Forget that the last micro-batch finished, as after a crash before its
    # commit: the restart replays it, and its output must not double.
    _forget_last_commit(ckpt)
    run()
    got = ingest.read_ingested(spark, table).collect()
    want = duck_for(folder).execute(ingest.SALES_INGEST_SQL).fetchall()
    assert_rows_match(got, want)
    total = sum(s.num_rows for s in slices)
    kept = ingest.newest_attempts(spark.read.parquet(quarantine))
    assert len(got) + kept.count() == total


def test_weekly_totals_stream_survives_restart_and_replay(spark):
    folder, slices = _landing(3)
    base = tempfile.mkdtemp(prefix="demandlens-totals-")
    landing, totals, ckpt = (os.path.join(base, n) for n in ("landing", "totals", "ckpt"))
    os.makedirs(landing)

    def run():
        ingest.run_weekly_totals(spark, landing, totals, ckpt).awaitTermination()

    pq.write_table(slices[0], os.path.join(landing, "part-0.parquet"))
    run()
    for i in (1, 2):
        pq.write_table(slices[i], os.path.join(landing, f"part-{i}.parquet"))
    run()
    _forget_last_commit(ckpt)
    run()
    got = ingest.read_weekly_totals(spark, totals).collect()
    want = duck_for(folder).execute(ingest.WEEKLY_TOTALS_SQL).fetchall()
    assert_rows_match(got, want)
    shutil.rmtree(base)


def test_stream_reads_csv_exports(spark):
    base = tempfile.mkdtemp(prefix="demandlens-csvstream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    # Made-up sales rows for the test, one with an impossible date.
    with open(os.path.join(landing, "dept_sales.csv"), "w") as f:
        f.write("Store,Dept,Date,Weekly_Sales,IsHoliday\n7,3,05/02/2021,.5,FALSE\n"
                "7,4,31/02/2021,1e5,FALSE\n8,3,5/2/2021,NA,TRUE\n")
    table, quarantine = os.path.join(base, "t"), os.path.join(base, "q")
    ingest.run_sales_ingest(spark, landing, table, quarantine, os.path.join(base, "c"),
                            fmt="csv").awaitTermination()
    rows = sorted(map(tuple, ingest.read_ingested(spark, table).collect()))
    assert [(r[0], r[1], str(r[2]), r[3], r[4]) for r in rows] == [
        (7, 3, "2021-02-05", 0.5, False), (8, 3, "2021-02-05", None, True)]
    assert ingest.newest_attempts(spark.read.parquet(quarantine)).select(
        F.col("Date_raw")).first()[0] == "31/02/2021"
    assert [f.name for f in DEPT_SALES_SCHEMA.fields] == ["Store", "Dept", "Date", "Weekly_Sales",
                                                           "IsHoliday"]
