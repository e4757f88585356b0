"""Data-quality analyses of the merged weekly table.

They only report: none of them stops a run. Each returns a small table;
the fact rows are reduced by partial aggregates before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from demandlens.functions.expressions import numeric_text, parse_day_first_date

from demandlens.operators.prepare import SALES_FLAG, parse_features, valid_sales
from demandlens.operators.segmentation import two_sided, ranked_top
from demandlens.operators.timeseries import cadence_summary, date_gaps, gap_counts, series_dates
from demandlens.plans.export import export_retail
from demandlens.plans.inputs import merged_rows, parsed_sales, prebuilt, raw_tables, with_merged
from demandlens.session import join_path, output_root
from demandlens.sources.readers import read_source, source_columns
from demandlens.sources.schemas import EXPORT_COLUMNS, MARKDOWN_COLUMNS, PAIR_KEYS, RAW_SCHEMAS
from demandlens.sources.writers import write_parquet


def _rows_of(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs, exploded into rows by the caller."""
    return F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged column's type and non-null count (one aggregate pass)."""
    merged = merged_rows(spark, data_dir)
    types = {f.name: f.dataType.simpleString() for f in merged.schema.fields}
    counts = merged.agg(*[F.count(F.col(c)).alias(c) for c in merged.columns])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("dtype"),
                 F.col(c).cast("long").alias("non_null"))
        for c in merged.columns])).alias("r"))
    return rows.select("r.column", "r.dtype", "r.non_null")


def markdown_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of merged rows missing each markdown column (percent)."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    agg = merged.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in MARKDOWN_COLUMNS])
    rows = agg.select("_rows", _rows_of([(c, F.col(c)) for c in MARKDOWN_COLUMNS],
                                        "column", "n_missing").alias("r"))
    return rows.select(
        "r.column", F.col("r.n_missing").cast("long").alias("n_missing"),
        F.try_divide(F.col("r.n_missing") * 100.0, F.col("_rows")).alias("missing_pct"))


def holiday_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the sales-side and context-side holiday flags agree everywhere."""
    merged = merged_rows(spark, data_dir, with_stores=False, keep_sales_flag=True)
    equal = F.col(SALES_FLAG).isNotNull() & F.col("IsHoliday").isNotNull() & (
        F.col(SALES_FLAG) == F.col("IsHoliday"))
    agg = merged.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(equal).alias("n_equal"))
    return agg.select(F.col("n_rows").cast("long"), F.col("n_equal").cast("long"),
                      (F.col("n_rows") == F.col("n_equal")).alias("identical"))


def context_quality(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per store, how well the store-week context covers the sales weeks.

    ``sales`` and ``features`` are the parsed exports (valid dates only).
    Returns ``Store, sales_weeks, context_weeks, missing_context_weeks``
    (sales weeks without a context row), ``duplicated_context_weeks``
    (context weeks with more than one row) and ``flag_disagreement_weeks``
    (weeks where some sales row and some context row carry different holiday
    flags). Both sides are first reduced to one row per store and week by
    partial aggregation, so the full outer join and the final grouping see
    store-weeks, not fact rows.
    """
    sw = (sales.where(F.col("Store").isNotNull())
          .groupBy("Store", "Date")
          .agg(F.bool_or(F.col(SALES_FLAG)).alias("_s_true"),
               F.bool_or(~F.col(SALES_FLAG)).alias("_s_false"))
          .withColumn("_in_sales", F.lit(True)))
    cw = (features.where(F.col("Store").isNotNull())
          .groupBy("Store", "Date")
          .agg(F.count(F.lit(1)).alias("_c_rows"),
               F.bool_or(F.col("IsHoliday")).alias("_c_true"),
               F.bool_or(~F.col("IsHoliday")).alias("_c_false"))
          .withColumn("_in_context", F.lit(True)))
    weeks = sw.join(cw, on=["Store", "Date"], how="full")
    in_sales, in_context = F.col("_in_sales").isNotNull(), F.col("_in_context").isNotNull()
    disagree = ((F.col("_s_true") & F.col("_c_false")) | (F.col("_s_false") & F.col("_c_true")))
    out = weeks.groupBy("Store").agg(
        F.count_if(in_sales).alias("sales_weeks"),
        F.count_if(in_context).alias("context_weeks"),
        F.count_if(in_sales & ~in_context).alias("missing_context_weeks"),
        F.count_if(F.col("_c_rows") > 1).alias("duplicated_context_weeks"),
        F.count_if(disagree).alias("flag_disagreement_weeks"))
    return out.select("Store", *[F.col(c).cast("long").alias(c) for c in out.columns[1:]])


def store_week_context_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: sales weeks without context, repeated context weeks and
    weeks whose holiday flags disagree, to find stores whose context export
    is unreliable."""
    t = raw_tables(spark, data_dir)
    return context_quality(valid_sales(t["dept_sales"]), parse_features(t["store_features"]))


def _duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows minus distinct rows over ``cols`` (NULLs equal), as one row.

    Grouping treats NULLs as equal, and the partial aggregate collapses a hot
    group of copies on the map side.
    """
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_duplicates"))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in the merged table beyond the first copy."""
    merged = merged_rows(spark, data_dir)
    return _duplicates(merged, merged.columns)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows repeating a (Store, Dept, Date) key beyond its first row."""
    merged = merged_rows(spark, data_dir, with_stores=False, by_store=True)
    return _duplicates(merged, ["Store", "Dept", "Date"])


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each day distance occurs between consecutive series rows."""
    merged = merged_rows(spark, data_dir, with_stores=False, by_store=True)
    return gap_counts(merged, PAIR_KEYS)


def abnormal_gaps(spark: SparkSession, data_dir: str, expected: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (pair, gap length) combinations with gap != 7."""
    merged = merged_rows(spark, data_dir, with_stores=False, by_store=True)
    counts = gap_counts(merged, PAIR_KEYS, by_series=True).where(F.col("gap_days") != expected)
    order = [F.col("n").desc(), F.col("Store").asc(), F.col("Dept").asc(), F.col("gap_days").asc()]
    return ranked_top(counts, order, k).select("rank", "Store", "Dept", "gap_days", "n")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged row with the days since the previous week of its series."""
    merged = merged_rows(spark, data_dir, with_stores=False, by_store=True)
    return date_gaps(merged, PAIR_KEYS).select("Store", "Dept", "Date", "gap_days")


def pair_cadence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store-department series: first and last week, weeks present, weeks
    missing inside the span and the longest gap, to rank series by how usable
    they are for forecasting."""
    merged = merged_rows(spark, data_dir, with_stores=False, by_store=True)
    return cadence_summary(merged, PAIR_KEYS)


def sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of merged rows with negative and with zero sales."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    x = F.col("Weekly_Sales")
    agg = merged.agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(x < 0).alias("negative"), F.count_if(x == 0).alias("zero"))
    rows = agg.select("_rows", _rows_of([("negative", F.col("negative")), ("zero", F.col("zero"))],
                                        "kind", "n").alias("r"))
    return rows.select("r.kind", F.col("r.n").cast("long").alias("n"),
                       F.try_divide(F.col("r.n") * 100.0, F.col("_rows")).alias("pct"))


def absent_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Required export columns whose source table does not have them."""
    found = source_columns(spark, data_dir)
    source = {**dict.fromkeys(EXPORT_COLUMNS, "store_features"),
              **dict.fromkeys(["Store", "Dept", "Date", "Weekly_Sales"], "dept_sales"),
              **dict.fromkeys(["Type", "Size"], "stores")}
    return [c for c in EXPORT_COLUMNS if c not in found[source[c]]]


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per required export column: whether the written merged table has it.

    Writes the export, unless a run has just done so, and reads its schema only.
    """
    written = set((prebuilt(data_dir) or export_retail(spark, data_dir)).columns)
    return spark.createDataFrame([(c, c in written) for c in EXPORT_COLUMNS], "column string, present boolean")


def source_report(source: str, rows: DataFrame, schema: StructType) -> DataFrame:
    """Per expected column of one source: whether it is there, and its missing and unusable values.

    Text is unusable if the merge can't turn it into a date or an amount. Names match in exact case; one pass reads
    the source, and columns that aren't expected are not read at all.
    """
    place = {name: i for i, name in enumerate(rows.columns)}
    types = [f.dataType for f in rows.schema.fields]
    rows = rows.toDF(*[f"c{i}" for i in range(len(types))])  # names that differ only in case stay apart

    def counts(name: str) -> Column:
        if name not in place:
            values = [F.lit(False), F.lit(None).cast("long"), F.lit(None).cast("long")]
        else:
            kind, value = types[place[name]], F.col(f"c{place[name]}")
            missing = value.isNull() | F.isnan(value) if isinstance(kind, (DoubleType, FloatType)) else value.isNull()
            usable = {"Date": parse_day_first_date, **dict.fromkeys(MARKDOWN_COLUMNS, numeric_text)}.get(name)
            bad = value.isNotNull() & usable(value).isNull() if usable and isinstance(kind, StringType) else F.lit(False)
            values = [F.lit(True), F.count_if(missing), F.count_if(bad)]
        return F.struct(F.lit(name).alias("column"), *[v.alias(n) for v, n in zip(values, ("present", "n_null", "n_unusable"))])

    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[counts(f.name) for f in schema.fields]).alias("columns")).select(
        "n_rows", F.inline("columns")).select(F.lit(source).alias("source"), "column", "present", "n_rows", "n_null", "n_unusable")


def source_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake check of the three exports before any join."""
    reports = [source_report(name, read_source(spark, data_dir, name), schema) for name, schema in RAW_SCHEMAS.items()]
    return reduce(DataFrame.unionByName, reports)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct stores and departments and the date range."""
    merged = merged_rows(spark, data_dir, with_stores=False)
    return merged.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("Store").cast("long").alias("n_stores"),
        F.count_distinct("Dept").cast("long").alias("n_depts"),
        F.min("Date").alias("min_date"), F.max("Date").alias("max_date"))


def extreme_weeks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest and lowest weekly sales rows (distributed top-k)."""
    merged = merged_rows(spark, data_dir, with_stores=False).where(F.col("Weekly_Sales").isNotNull())
    keys = [F.col("Store").asc(), F.col("Dept").asc(), F.col("Date").asc()]
    out = two_sided(merged, [F.col("Weekly_Sales").desc(), *keys],
                    [F.col("Weekly_Sales").asc(), *keys], k, "highest", "lowest")
    return out.select("side", "rank", "Store", "Dept", "Date", "Weekly_Sales", "IsHoliday")


def rejected_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose Date text does not parse, with the raw text, so that
    the export's quarantine can be inspected and fixed at the source."""
    from demandlens.operators.prepare import rejected_sales
    from demandlens.plans.inputs import raw_tables

    rows = rejected_sales(raw_tables(spark, data_dir)["dept_sales"])
    return rows.select("Store", "Dept", F.col("Date_raw"), "Weekly_Sales",
                       F.col(SALES_FLAG).alias("IsHoliday"))


def quality_checks(merged: DataFrame, rejected_dates: DataFrame,
                   absent: Sequence[str] = ()) -> DataFrame:
    """All named quality counts of a merged table as ``check, n`` rows.

    ``merged`` must carry the sales-side flag as ``IsHoliday_sales``; ``absent``
    lists required columns that the sources lack. The
    counts come from three aggregates over the merged rows (one pass for the
    plain counts, one grouped by whole row, one over distinct series dates)
    plus one over the rejected rows.
    """
    x = F.col("Weekly_Sales")
    flag_equal = (F.col(SALES_FLAG).isNotNull() & F.col("IsHoliday").isNotNull()
                  & (F.col(SALES_FLAG) == F.col("IsHoliday")))
    all_md_null = None
    for c in MARKDOWN_COLUMNS:
        term = F.col(c).isNull()
        all_md_null = term if all_md_null is None else all_md_null & term
    export_cols = [c for c in EXPORT_COLUMNS if c in merged.columns]
    missing_required = len(set(EXPORT_COLUMNS) - set(export_cols) | set(absent))
    plain = merged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("IsHoliday").isNull()).alias("unmatched_features"),
        F.count_if(F.col("Type").isNull()).alias("unmatched_stores"),
        F.count_if(~flag_equal).alias("flag_mismatches"),
        F.count_if(x.isNull()).alias("missing_sales"),
        F.count_if(x < 0).alias("negative_rows"),
        F.count_if(x == 0).alias("zero_rows"),
        F.count_if(all_md_null).alias("no_markdown_rows"))
    distinct_rows = merged.select(*export_cols).groupBy(*export_cols).agg(
        F.count(F.lit(1)).alias("_c")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    # Merged rows always carry a parsed Date, so the distinct series dates
    # are the distinct grain keys; the store and department counts come from
    # that far smaller table instead of expanding every merged row.
    sd = series_dates(merged, PAIR_KEYS)
    # Rows repeating a series date have a gap of 0, which is not 7 either.
    gaps = sd.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_distinct("Store").alias("n_stores"),
        F.count_distinct("Dept").alias("n_depts"),
        (F.count_if(F.col("_gap").isNotNull() & (F.col("_gap") != 7))
         + F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))).alias("gaps_not_7"))
    rejected = rejected_dates.agg(F.count(F.lit(1)).alias("rejected_dates"))
    from demandlens.operators.quantiles import attach_row

    one = attach_row(attach_row(attach_row(plain, distinct_rows), gaps),
                     rejected)
    checks = [
        ("n_rows", F.col("n_rows")), ("n_stores", F.col("n_stores")),
        ("n_depts", F.col("n_depts")), ("rejected_dates", F.col("rejected_dates")),
        ("duplicate_rows", F.col("n_rows") - F.col("distinct_rows")),
        ("duplicate_keys", F.col("n_rows") - F.col("distinct_keys")),
        ("unmatched_features", F.col("unmatched_features")),
        ("unmatched_stores", F.col("unmatched_stores")),
        ("flag_mismatches", F.col("flag_mismatches")),
        ("missing_sales", F.col("missing_sales")), ("negative_rows", F.col("negative_rows")),
        ("zero_rows", F.col("zero_rows")), ("no_markdown_rows", F.col("no_markdown_rows")),
        ("gaps_not_7", F.col("gaps_not_7")),
        ("missing_required_columns", F.lit(missing_required)),
    ]
    return one.select(_rows_of([(n, F.coalesce(v, F.lit(0)).cast("long")) for n, v in checks],
                               "check", "n").alias("r")).select("r.check", "r.n")


def retail_quality_report(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Validation job: write the named quality counts and return them."""
    merged = merged_rows(spark, data_dir, keep_sales_flag=True)
    rejected = parsed_sales(spark, data_dir).where(F.col("Date").isNull())
    report = quality_checks(merged, rejected, absent_columns(spark, data_dir))
    path = join_path(output_dir or output_root(spark), "quality_report")
    return spark.read.parquet(write_parquet(report.coalesce(1), path))


_EXPORT_TYPES = [
    ("Store", "bigint"), ("Dept", "int"), ("Date", "date"), ("Weekly_Sales", "double"),
    ("IsHoliday", "boolean"), ("Temperature", "double"), ("Fuel_Price", "double"),
    ("MarkDown1", "double"), ("MarkDown2", "double"), ("MarkDown3", "double"),
    ("MarkDown4", "double"), ("MarkDown5", "double"), ("CPI", "double"),
    ("Unemployment", "double"), ("Type", "string"), ("Size", "int"),
]

COLUMN_PROFILE_SQL = with_merged("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{t}' AS dtype, CAST(count({c}) AS BIGINT) AS non_null FROM merged"
    for c, t in _EXPORT_TYPES))

MARKDOWN_MISSING_SQL = with_merged("""
SELECT m.column, m.n_missing,
       100.0 * m.n_missing / nullif(m.n_rows, 0) AS missing_pct
FROM (
  SELECT 'MarkDown' || k AS column,
         CAST(CASE k WHEN 1 THEN count(*) FILTER (WHERE MarkDown1 IS NULL)
                     WHEN 2 THEN count(*) FILTER (WHERE MarkDown2 IS NULL)
                     WHEN 3 THEN count(*) FILTER (WHERE MarkDown3 IS NULL)
                     WHEN 4 THEN count(*) FILTER (WHERE MarkDown4 IS NULL)
                     ELSE count(*) FILTER (WHERE MarkDown5 IS NULL) END AS BIGINT) AS n_missing,
         count(*) AS n_rows
  FROM merged, range(1, 6) r(k)
  GROUP BY k
) m""")

HOLIDAY_FLAG_AGREEMENT_SQL = with_merged("""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE IsHoliday_sales = IsHoliday) AS BIGINT) AS n_equal,
       count(*) = count(*) FILTER (WHERE IsHoliday_sales = IsHoliday) AS identical
FROM merged_all""")

DUPLICATE_ROW_COUNT_SQL = with_merged("""
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT count(*) AS c FROM merged
      GROUP BY Store, Dept, Date, Weekly_Sales, IsHoliday, Temperature, Fuel_Price,
               MarkDown1, MarkDown2, MarkDown3, MarkDown4, MarkDown5, CPI, Unemployment, Type, Size)""")

DUPLICATE_KEY_COUNT_SQL = with_merged("""
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT count(*) AS c FROM merged GROUP BY Store, Dept, Date)""")

_GAPS_CTE = """
gaps AS (
  SELECT Store, Dept, Date,
         CAST(Date - lag(Date) OVER (PARTITION BY Store, Dept ORDER BY Date) AS INTEGER) AS gap_days
  FROM merged
)"""

GAP_DISTRIBUTION_SQL = with_merged("""
SELECT gap_days, CAST(count(*) AS BIGINT) AS n FROM gaps
WHERE gap_days IS NOT NULL GROUP BY gap_days""", _GAPS_CTE)

ABNORMAL_GAPS_SQL = with_merged("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, Store, Dept, gap_days) AS INTEGER) AS rank,
       Store, Dept, gap_days, n
FROM (SELECT Store, Dept, gap_days, CAST(count(*) AS BIGINT) AS n FROM gaps
      WHERE gap_days IS NOT NULL AND gap_days <> 7 GROUP BY Store, Dept, gap_days)
ORDER BY n DESC, Store, Dept, gap_days LIMIT 10""", _GAPS_CTE)

SERIES_GAPS_SQL = with_merged("SELECT Store, Dept, Date, gap_days FROM gaps", _GAPS_CTE)

STORE_WEEK_CONTEXT_QUALITY_SQL = with_merged("""
SELECT coalesce(sw.Store, cw.Store) AS Store,
       CAST(count(sw.Date) AS BIGINT) AS sales_weeks,
       CAST(count(cw.Date) AS BIGINT) AS context_weeks,
       CAST(count(*) FILTER (WHERE cw.Date IS NULL) AS BIGINT) AS missing_context_weeks,
       CAST(count(*) FILTER (WHERE cw.c > 1) AS BIGINT) AS duplicated_context_weeks,
       CAST(count(*) FILTER (WHERE (sw.s_true AND cw.c_false) OR (sw.s_false AND cw.c_true))
            AS BIGINT) AS flag_disagreement_weeks
FROM sw FULL OUTER JOIN cw ON sw.Store = cw.Store AND sw.Date = cw.Date
GROUP BY 1""", """sw AS (
  SELECT Store, Date, bool_or(IsHoliday_sales) AS s_true, bool_or(NOT IsHoliday_sales) AS s_false
  FROM parsed_sales WHERE Date IS NOT NULL AND Store IS NOT NULL GROUP BY Store, Date
),
cw AS (
  SELECT Store, Date, count(*) AS c, bool_or(IsHoliday) AS c_true, bool_or(NOT IsHoliday) AS c_false
  FROM parsed_features WHERE Date IS NOT NULL AND Store IS NOT NULL GROUP BY Store, Date
)""")

PAIR_CADENCE_SUMMARY_SQL = with_merged("""
SELECT Store, Dept, min(Date) AS first_date, max(Date) AS last_date,
       CAST(count(*) AS BIGINT) AS n_weeks, CAST(sum(c) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(greatest(ceil(gap_days / 7.0) - 1, 0)), 0) AS BIGINT) AS missing_weeks,
       max(gap_days) AS longest_gap_days
FROM (SELECT Store, Dept, Date, c,
             CAST(Date - lag(Date) OVER (PARTITION BY Store, Dept ORDER BY Date) AS INTEGER)
               AS gap_days
      FROM (SELECT Store, Dept, Date, count(*) AS c FROM merged GROUP BY Store, Dept, Date))
GROUP BY Store, Dept""")

SIGN_COUNTS_SQL = with_merged("""
SELECT kind, n, 100.0 * n / nullif(total, 0) AS pct FROM (
  SELECT 'negative' AS kind, CAST(count(*) FILTER (WHERE Weekly_Sales < 0) AS BIGINT) AS n,
         count(*) AS total FROM merged
  UNION ALL
  SELECT 'zero', CAST(count(*) FILTER (WHERE Weekly_Sales = 0) AS BIGINT), count(*) FROM merged)""")

REQUIRED_COLUMNS_SQL = """
SELECT column_name AS column, true AS present
FROM (VALUES ('Store'), ('Dept'), ('Date'), ('Weekly_Sales'), ('IsHoliday'), ('Temperature'),
             ('Fuel_Price'), ('MarkDown1'), ('MarkDown2'), ('MarkDown3'), ('MarkDown4'),
             ('MarkDown5'), ('CPI'), ('Unemployment'), ('Type'), ('Size')) t(column_name)"""

COVERAGE_SUMMARY_SQL = with_merged("""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT Store) AS BIGINT) AS n_stores,
       CAST(count(DISTINCT Dept) AS BIGINT) AS n_depts, min(Date) AS min_date, max(Date) AS max_date
FROM merged""")

EXTREME_WEEKS_SQL = with_merged("""
SELECT * FROM (
  SELECT 'highest' AS side,
         CAST(row_number() OVER (ORDER BY Weekly_Sales DESC, Store, Dept, Date) AS INTEGER) AS rank,
         Store, Dept, Date, Weekly_Sales, IsHoliday
  FROM merged WHERE Weekly_Sales IS NOT NULL
  QUALIFY rank <= 10
  UNION ALL
  SELECT 'lowest',
         CAST(row_number() OVER (ORDER BY Weekly_Sales ASC, Store, Dept, Date) AS INTEGER),
         Store, Dept, Date, Weekly_Sales, IsHoliday
  FROM merged WHERE Weekly_Sales IS NOT NULL
  QUALIFY row_number() OVER (ORDER BY Weekly_Sales ASC, Store, Dept, Date) <= 10)""")

REJECTED_SALES_DATES_SQL = with_merged("""
SELECT Store, Dept, Date_raw, Weekly_Sales, IsHoliday_sales AS IsHoliday
FROM parsed_sales WHERE Date IS NULL""")

RETAIL_QUALITY_REPORT_SQL = with_merged("""
SELECT check_name AS check, CAST(n AS BIGINT) AS n FROM (
  SELECT 'n_rows' AS check_name, (SELECT count(*) FROM merged) AS n
  UNION ALL SELECT 'n_stores', (SELECT count(DISTINCT Store) FROM merged)
  UNION ALL SELECT 'n_depts', (SELECT count(DISTINCT Dept) FROM merged)
  UNION ALL SELECT 'rejected_dates', (SELECT count(*) FROM parsed_sales WHERE Date IS NULL)
  UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM merged)
      - (SELECT count(*) FROM (SELECT DISTINCT * FROM merged))
  UNION ALL SELECT 'duplicate_keys', (SELECT count(*) FROM merged)
      - (SELECT count(*) FROM (SELECT DISTINCT Store, Dept, Date FROM merged))
  UNION ALL SELECT 'unmatched_features', (SELECT count(*) FROM merged WHERE IsHoliday IS NULL)
  UNION ALL SELECT 'unmatched_stores', (SELECT count(*) FROM merged WHERE Type IS NULL)
  UNION ALL SELECT 'flag_mismatches', (SELECT count(*) FROM merged_all
      WHERE IsHoliday_sales IS NULL OR IsHoliday IS NULL OR IsHoliday_sales <> IsHoliday)
  UNION ALL SELECT 'missing_sales', (SELECT count(*) FROM merged WHERE Weekly_Sales IS NULL)
  UNION ALL SELECT 'negative_rows', (SELECT count(*) FROM merged WHERE Weekly_Sales < 0)
  UNION ALL SELECT 'zero_rows', (SELECT count(*) FROM merged WHERE Weekly_Sales = 0)
  UNION ALL SELECT 'no_markdown_rows', (SELECT count(*) FROM merged WHERE MarkDown1 IS NULL
      AND MarkDown2 IS NULL AND MarkDown3 IS NULL AND MarkDown4 IS NULL AND MarkDown5 IS NULL)
  UNION ALL SELECT 'gaps_not_7', (SELECT count(*) FROM gaps WHERE gap_days IS NOT NULL AND gap_days <> 7)
  UNION ALL SELECT 'missing_required_columns', 0)""", _GAPS_CTE)

_DAY = "regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(Date, '%d/%m/%Y') IS NOT NULL"


def _source_sql(name: str) -> str:
    rows = []
    for field in RAW_SCHEMAS[name].fields:
        c, isnan = field.name, f" OR isnan({field.name})" if isinstance(field.dataType, DoubleType) else ""
        usable = _DAY if c == "Date" else f"regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')" if c in MARKDOWN_COLUMNS else "true"
        rows.append(f"SELECT '{name}' AS source, '{c}' AS column, true AS present, CAST(count(*) AS BIGINT) AS n_rows, "
                    f"CAST(count(*) FILTER ({c} IS NULL{isnan}) AS BIGINT) AS n_null, "
                    f"CAST(count(*) FILTER ({c} IS NOT NULL AND NOT ({usable})) AS BIGINT) AS n_unusable FROM {name}")
    return "\nUNION ALL ".join(rows)


SOURCE_EXPORT_REPORT_SQL = "\nUNION ALL ".join(map(_source_sql, RAW_SCHEMAS))
