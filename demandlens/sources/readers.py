"""Readers that bind source columns by name to a declared schema.

Parquet and CSV exports are both supported. Columns are selected by header
name (the column order of an export is not trusted) and cast to the declared
type. CSV fields are read as text first so that the many missing-value tokens
of spreadsheet exports become NULL instead of turning a numeric column into
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions.expressions import null_missing_tokens
from demandlens.sources.schemas import RAW_SCHEMAS
from demandlens.session import join_path

# Decimal numbers, also without digits before or after the point or with an exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRUE_TOKENS = ["true", "t", "yes", "y", "1"]
_FALSE_TOKENS = ["false", "f", "no", "n", "0"]


def _text_to_type(col: Column, dtype: T.DataType) -> Column:
    """Convert CSV text to ``dtype``; unparseable values become NULL."""
    text = null_missing_tokens(F.trim(col))
    if isinstance(dtype, T.StringType):
        return null_missing_tokens(col)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return (F.when(low.isin(_TRUE_TOKENS), F.lit(True))
                .when(low.isin(_FALSE_TOKENS), F.lit(False)))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text).cast(dtype)
    return F.when(text.rlike(NUMBER), text).cast(dtype)


def bind_schema(df: DataFrame, schema: T.StructType, from_text: bool = False) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A column absent from the source is added as NULL of its declared type, so the
    read does not fail; :func:`source_columns` tells which columns are absent.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            value = _text_to_type(src, field.dataType) if from_text else src.cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str | None = None) -> DataFrame:
    """Read one export at ``path`` (Parquet or CSV) bound to ``schema``."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("mode", "PERMISSIVE").csv(path))
        return bind_schema(raw, schema, from_text=True)
    return bind_schema(spark.read.format(fmt).load(path), schema)


def read_source(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One export exactly as it arrived: its own columns, types and text."""
    return spark.read.format(fmt).option("header", True).load(join_path(data_dir, f"{name}.{fmt}"))


def source_columns(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, set[str]]:
    """Names of the columns that each export of a folder really has."""
    return {name: set(read_source(spark, data_dir, name, fmt).columns) for name in RAW_SCHEMAS}


def load_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                    paths: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read ``stores``, ``store_features`` and ``dept_sales`` from a folder.

    Each table is ``<data_dir>/<name>.<fmt>`` unless ``paths`` names it.
    """
    paths = paths or {}
    out = {}
    for name, schema in RAW_SCHEMAS.items():
        path = paths.get(name) or join_path(data_dir, f"{name}.{fmt}")
        out[name] = read_table(spark, path, schema, fmt)
    return out
