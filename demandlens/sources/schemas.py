"""Declared schemas of the three raw exports and of the merged table.

Raw dates and markdown amounts stay text here: they are parsed and coerced
by ``demandlens.functions`` so that bad values can be counted and
quarantined instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORES_SCHEMA = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Size", T.IntegerType()),
])

# The five promotional markdown kinds, in export order.
MARKDOWN_COLUMNS = ["MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5"]

STORE_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("Fuel_Price", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in MARKDOWN_COLUMNS]
    + [
        T.StructField("CPI", T.DoubleType()),
        T.StructField("Unemployment", T.DoubleType()),
        T.StructField("IsHoliday", T.BooleanType()),
    ]
)

DEPT_SALES_SCHEMA = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Dept", T.IntegerType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("IsHoliday", T.BooleanType()),
])

RAW_SCHEMAS = {
    "stores": STORES_SCHEMA,
    "store_features": STORE_FEATURES_SCHEMA,
    "dept_sales": DEPT_SALES_SCHEMA,
}

# The merged weekly export: the sixteen required columns, in order.
MERGED_SCHEMA = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("Dept", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Weekly_Sales", T.DoubleType()),
        T.StructField("IsHoliday", T.BooleanType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("Fuel_Price", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MARKDOWN_COLUMNS]
    + [
        T.StructField("CPI", T.DoubleType()),
        T.StructField("Unemployment", T.DoubleType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Size", T.IntegerType()),
    ]
)

EXPORT_COLUMNS = [f.name for f in MERGED_SCHEMA.fields]

# Key of the merged table: one weekly series per (Store, Dept).
PAIR_KEYS = ["Store", "Dept"]
GRAIN_KEYS = ["Store", "Dept", "Date"]
