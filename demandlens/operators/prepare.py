"""Build the merged weekly table from the three raw exports.

sales (Store, Dept, Date) --left--> store-week context (Store, Date)
      --left--> store dimension (Store)

Dates are parsed before the join, so ``5/2/2021`` and ``05/02/2021`` meet.
Repeated context keys multiply sales rows, as a left join does; nothing is
deduplicated here because the quality checks count those repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expressions import (
    coerce_decimal_text,
    nan_to_null,
    parse_day_first_date,
)
from demandlens.session import by_store as deal_by_store, store_parts
from demandlens.sources.schemas import EXPORT_COLUMNS, MARKDOWN_COLUMNS

SALES_FLAG = "IsHoliday_sales"


def with_parsed_once(df: DataFrame, parsed: dict[str, Column], keep: list[Column]) -> DataFrame:
    """Select ``keep`` plus the ``parsed`` expressions, each evaluated once.

    Catalyst pushes a filter below a plain projection by inlining the
    projected expression, so a filter on a parsed date would parse every date
    twice. The parsed columns are therefore produced by a one-element
    ``inline`` generator: a filter on them stays above the parse, which runs
    once per row in the same code-generated stage as the scan. The ``keep``
    columns pass through the generator untouched, so columns that a query
    never uses are still pruned at the Parquet scan.
    """
    fields = [expr.alias(name) for name, expr in parsed.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_sales(raw_sales: DataFrame) -> DataFrame:
    """Typed sales rows with ``Date`` parsed (NULL when unparseable).

    Keeps the raw text as ``Date_raw`` and the sales-side holiday flag as
    ``IsHoliday_sales``; Weekly_Sales NaN becomes NULL.
    """
    out = with_parsed_once(
        raw_sales, {"Date": parse_day_first_date("Date")},
        [F.col("Store"), F.col("Dept"), nan_to_null("Weekly_Sales").alias("Weekly_Sales"),
         F.col("IsHoliday").alias(SALES_FLAG), F.col("Date").alias("Date_raw")])
    return out.select("Store", "Dept", "Date", "Weekly_Sales", SALES_FLAG, "Date_raw")


def valid_sales(raw_sales: DataFrame) -> DataFrame:
    """Sales rows whose Date parses, without the raw text."""
    return parse_sales(raw_sales).where(F.col("Date").isNotNull()).drop("Date_raw")


def rejected_sales(raw_sales: DataFrame) -> DataFrame:
    """Quarantine: sales rows whose Date does not parse, with the raw text."""
    return (parse_sales(raw_sales).where(F.col("Date").isNull())
            .select("Store", "Dept", "Date_raw", "Weekly_Sales", SALES_FLAG))


def parse_features(raw_features: DataFrame) -> DataFrame:
    """Store-week context with Date parsed and markdown text coerced; other
    values are kept as they are.

    Rows with an unparseable Date are dropped: a NULL key matches nothing in
    the join anyway, and dropping them early keeps them out of the shuffle.
    """
    keep = [F.col("Store"), F.col("Temperature"), F.col("Fuel_Price")]
    keep += [coerce_decimal_text(c).alias(c) for c in MARKDOWN_COLUMNS]
    keep += [F.col("CPI"), F.col("Unemployment"), F.col("IsHoliday")]
    out = with_parsed_once(raw_features, {"Date": parse_day_first_date("Date")}, keep)
    cols = ["Store", "Date", "Temperature", "Fuel_Price", *MARKDOWN_COLUMNS,
            "CPI", "Unemployment", "IsHoliday"]
    return out.select(*cols).where(F.col("Date").isNotNull())


def join_sales_features(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join parsed sales to parsed context on (Store, Date).

    Both holiday flags survive: ``IsHoliday_sales`` and the context's
    ``IsHoliday`` (NULL when unmatched). Keys use SQL equality, so a NULL
    Store matches nothing. Repeated context keys multiply rows.

    Both sides grow with the number of stores, so no side is forced to
    broadcast; adaptive execution picks broadcast or a sort-merge join from
    runtime sizes and splits skewed keys.
    """
    return sales.join(features, on=["Store", "Date"], how="left")


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-join the store dimension on Store (unique there)."""
    return df.join(stores, on="Store", how="left")


def build_retail(raw_sales: DataFrame, raw_features: DataFrame, raw_stores: DataFrame,
                 with_stores: bool = True, keep_sales_flag: bool = False,
                 fill_markdowns: bool = False, by_store: bool = False,
                 pairs: DataFrame | None = None) -> DataFrame:
    """The merged weekly table: the 16 export columns in export order.

    ``with_stores=False`` skips the store join for analyses that never read
    Type or Size; because Store is unique in the dimension the join cannot
    change the row count, so those analyses see the same rows.
    ``keep_sales_flag`` also returns the sales-side flag as
    ``IsHoliday_sales``; ``fill_markdowns`` writes absent markdowns as 0.
    ``by_store`` is for analyses of single series: both exports are dealt out by
    Store, so that the join and all later groups of a series need no other shuffle.
    ``pairs`` keeps the rows of a few (Store, Dept) only, before any join.
    """
    sales, features = valid_sales(raw_sales), parse_features(raw_features)
    if pairs is not None:
        sales = sales.join(F.broadcast(pairs), ["Store", "Dept"], "left_semi")
        features = features.join(F.broadcast(pairs), "Store", "left_semi")
    if by_store:
        parts = store_parts(raw_sales)
        sales, features = deal_by_store(sales, parts), deal_by_store(features, parts)
    merged = join_sales_features(sales, features)
    cols = list(EXPORT_COLUMNS)
    if with_stores:
        merged = join_stores(merged, raw_stores.select("Store", "Type", "Size"))
    else:
        cols = [c for c in cols if c not in ("Type", "Size")]
    if keep_sales_flag:
        cols.append(SALES_FLAG)
    out = merged.select(*cols)
    if fill_markdowns:
        out = out.fillna(0.0, subset=MARKDOWN_COLUMNS)
    return out
