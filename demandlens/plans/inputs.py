"""Inputs shared by the named analyses: raw tables and the merged rows.

Every analysis takes a folder that holds ``dept_sales``, ``store_features``
and ``stores`` (Parquet by default) and rebuilds the merged weekly rows
lazily; Catalyst prunes the columns an analysis does not read down to the
Parquet scan.

``MERGED_ROWS_SQL`` states the same merge in plain SQL over tables named
``dept_sales``, ``store_features`` and ``stores``; the analyses' check
queries start from it, so they can be checked on an independent engine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.prepare import build_retail, parse_sales, valid_sales
from demandlens.session import by_store as deal_by_store, store_parts
from demandlens.sources.readers import load_raw_tables


def raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three raw exports in ``data_dir``, bound to their declared schemas."""
    return load_raw_tables(spark, data_dir, fmt)


_PREBUILT: dict[str, DataFrame] = {}
_SAVED: dict[tuple[str, str], DataFrame] = {}


@contextmanager
def prebuilt_merged(data_dir: str, merged: DataFrame) -> Iterator[None]:
    """Serve ``merged`` (e.g. a written export) as the merged rows of
    ``data_dir`` while the block runs, so that a multi-analysis run reads the
    merged table once instead of re-joining the raw exports per analysis."""
    _PREBUILT[data_dir] = merged
    try:
        yield
    finally:
        _PREBUILT.pop(data_dir, None)
        for key in [k for k in _SAVED if k[0] == data_dir]:
            del _SAVED[key]


def saved_once(data_dir: str, name: str, save: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``save`` writes; while :func:`prebuilt_merged` serves ``data_dir``, it is written only once."""
    if data_dir not in _PREBUILT:
        return save()
    if (data_dir, name) not in _SAVED:
        _SAVED[data_dir, name] = save()
    return _SAVED[data_dir, name]


def prebuilt(data_dir: str) -> DataFrame | None:
    """The merged rows that :func:`prebuilt_merged` serves for ``data_dir``, if any."""
    return _PREBUILT.get(data_dir)


def merged_rows(spark: SparkSession, data_dir: str, with_stores: bool = True,
                keep_sales_flag: bool = False, fmt: str = "parquet", by_store: bool = False,
                pairs: DataFrame | None = None) -> DataFrame:
    """The merged weekly rows built from the exports in ``data_dir``.

    With ``by_store``, all rows of a store lie in one partition, as analyses of single series need them.
    ``pairs`` keeps the rows of a few (Store, Dept) only.
    """
    prebuilt = _PREBUILT.get(data_dir)
    if prebuilt is not None and not keep_sales_flag:
        if pairs is not None:
            prebuilt = prebuilt.join(F.broadcast(pairs), ["Store", "Dept"], "left_semi")
        cols = [c for c in prebuilt.columns if with_stores or c not in ("Type", "Size")]
        return deal_by_store(prebuilt.select(*cols), store_parts(prebuilt)) if by_store else prebuilt.select(*cols)
    t = raw_tables(spark, data_dir, fmt)
    return build_retail(t["dept_sales"], t["store_features"], t["stores"],
                        with_stores=with_stores, keep_sales_flag=keep_sales_flag, by_store=by_store, pairs=pairs)


def merged_stores(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distinct ``Store, Size`` of the stores that occur in the merged rows.

    The merge left-joins every valid sales row, so the context join cannot
    change which stores occur; this reads only the sales Store and Date and
    the store dimension. The distinct is partially aggregated per task, so
    the shuffle carries at most one row per store and task.
    """
    prebuilt = _PREBUILT.get(data_dir)
    if prebuilt is not None:
        present = prebuilt.select("Store", "Size")
    else:
        t = raw_tables(spark, data_dir, fmt)
        sold = valid_sales(t["dept_sales"]).select("Store").distinct()
        present = sold.join(t["stores"].select("Store", "Size"), on="Store", how="inner")
    return (present.where(F.col("Store").isNotNull() & F.col("Size").isNotNull())
            .select("Store", "Size").distinct())


def parsed_sales(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sales rows with the parsed Date (NULL when invalid) and raw text."""
    return parse_sales(raw_tables(spark, data_dir, fmt)["dept_sales"])


_DATE_TEXT = r"'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"
_DECIMAL_TEXT = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_DATE_TEXT}) "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END")


def _markdown_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_DECIMAL_TEXT}) "
            f"THEN CAST({col} AS DOUBLE) END AS {col}")


MERGED_ROWS_SQL = f"""
parsed_sales AS (
  SELECT Store, Dept, {_date_sql('Date')} AS Date,
         CASE WHEN isnan(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
         IsHoliday AS IsHoliday_sales, Date AS Date_raw
  FROM dept_sales
),
parsed_features AS (
  SELECT Store, {_date_sql('Date')} AS Date, Temperature, Fuel_Price,
         {_markdown_sql('MarkDown1')}, {_markdown_sql('MarkDown2')}, {_markdown_sql('MarkDown3')},
         {_markdown_sql('MarkDown4')}, {_markdown_sql('MarkDown5')},
         CPI, Unemployment, IsHoliday
  FROM store_features
),
joined AS (
  SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales, f.IsHoliday, f.Temperature, f.Fuel_Price,
         f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5,
         f.CPI, f.Unemployment, s.IsHoliday_sales
  FROM parsed_sales s
  LEFT JOIN parsed_features f ON s.Store = f.Store AND s.Date = f.Date
  WHERE s.Date IS NOT NULL
),
merged_all AS (
  SELECT j.*, st.Type, st.Size
  FROM joined j LEFT JOIN stores st ON j.Store = st.Store
),
merged AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, Temperature, Fuel_Price,
         MarkDown1, MarkDown2, MarkDown3, MarkDown4, MarkDown5, CPI, Unemployment, Type, Size
  FROM merged_all
)"""


def with_merged(select_sql: str, extra_ctes: str = "") -> str:
    """A full SQL query: the merge CTEs, optional extra CTEs, then ``select_sql``."""
    ctes = MERGED_ROWS_SQL + (",\n" + extra_ctes if extra_ctes else "")
    return f"WITH {ctes}\n{select_sql}"
