"""End-to-end analysis run: build, validate and every analysis table.

The merged export is written first and read back; every later analysis reads
that written table (see :func:`demandlens.plans.inputs.prebuilt_merged`), so
the raw exports are parsed and joined once per run. Each table lands in its
own folder under one output folder (as a new version, see
:mod:`demandlens.sources.writers`), and the function returns a manifest of the
written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandlens.plans import charts, demand, quality, segments
from demandlens.plans.export import export_retail
from demandlens.plans.inputs import prebuilt_merged
from demandlens.session import join_path, output_root
from demandlens.sources.writers import latest_version, write_parquet

Analysis = Callable[[SparkSession, str], DataFrame]

# Tables written by the run, in the order they are computed.
RUN_TABLES: dict[str, Analysis] = {
    "column_profile": quality.column_profile,
    "markdown_missing_report": quality.markdown_missing_report,
    "holiday_flag_agreement": quality.holiday_flag_agreement,
    "required_columns_check": quality.required_columns_check,
    "store_week_context_quality": quality.store_week_context_quality,
    "duplicate_row_count": quality.duplicate_row_count,
    "duplicate_key_count": quality.duplicate_key_count,
    "gap_distribution": quality.gap_distribution,
    "abnormal_gaps": quality.abnormal_gaps,
    "series_gaps": quality.series_gaps,
    "pair_cadence_summary": quality.pair_cadence_summary,
    "sign_counts": quality.sign_counts,
    "coverage_summary": quality.coverage_summary,
    "extreme_weeks": quality.extreme_weeks,
    "rejected_sales_dates": quality.rejected_sales_dates,
    "target_profile": demand.target_profile,
    "sign_rates_by_holiday": demand.sign_rates_by_holiday,
    "weekly_trend": demand.weekly_trend,
    "seasonality_by_week": demand.seasonality_by_week,
    "seasonality_by_month": demand.seasonality_by_month,
    "holiday_uplift": demand.holiday_uplift,
    "holiday_delta": demand.holiday_delta,
    "markdown_features": demand.markdown_features,
    "promo_uplift": demand.promo_uplift,
    "markdown_uplift_by_kind": demand.markdown_uplift_by_kind,
    "promotion_holiday_uplift_report": demand.promotion_holiday_uplift_report,
    "store_type_summary": demand.store_type_summary,
    "store_size_bins": demand.store_size_bins,
    "size_bin_summary": demand.size_bin_summary,
    "store_volatility": segments.store_volatility,
    "store_volatility_extremes": segments.store_volatility_extremes,
    "store_volatility_top": segments.store_volatility_top,
    "dept_stats": segments.dept_stats,
    "dept_ranking": segments.dept_ranking,
    "dept_weekly_series": segments.dept_weekly_series,
    "dept_weekly_wide": segments.dept_weekly_wide,
    "dept_seasonal_index": segments.dept_seasonal_index,
    "pair_stats": segments.pair_stats,
    "pair_quadrants": segments.pair_quadrants,
    "representative_pairs": segments.representative_pairs,
    "quadrant_counts": segments.quadrant_counts,
    "representative_pair_series": segments.representative_pair_series,
    "stability_tiers_abs_cv": segments.stability_tiers_abs_cv,
    "stability_tiers_positive_mean": segments.stability_tiers_positive_mean,
    "tier_chart_table": segments.tier_chart_table,
    "sales_histogram": charts.sales_histogram,
    "signed_log_histogram": charts.signed_log_histogram,
    "holiday_delta_histogram": charts.holiday_delta_histogram,
    "store_cv_histogram": charts.store_cv_histogram,
    "sales_box_stats": charts.sales_box_stats,
    "sales_box_outliers": charts.sales_box_outliers,
    "holiday_box_stats": charts.holiday_box_stats,
    "promo_box_stats": charts.promo_box_stats,
    "markdown_scatter_sample": charts.markdown_scatter_sample,
}


def run_eda(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole analysis into ``output_dir``; return ``table, n_rows, path``."""
    out = output_dir or join_path(output_root(spark), "eda_run")
    written: list[tuple[str, str]] = []
    export = export_retail(spark, data_dir, output_dir=out)
    written.append(("retail", join_path(out, "retail")))
    written.append(("retail_rejected_dates", join_path(out, "retail_rejected_dates")))
    quality.retail_quality_report(spark, data_dir, output_dir=out)
    written.append(("quality_report", join_path(out, "quality_report")))
    with prebuilt_merged(data_dir, export):
        for name, analysis in RUN_TABLES.items():
            written.append((name, join_path(out, name)))
            write_parquet(analysis(spark, data_dir), join_path(out, name))
        segments.volatility_risk_report(spark, data_dir, output_dir=out)
        written += [(n, join_path(out, n))
                    for n in ("pair_tiers", "high_impact_watch_list", "tier_summary")]
        segments.store_dept_scorecard(spark, data_dir, output_dir=out)
        written.append(("store_dept_scorecard", join_path(out, "store_dept_scorecard")))
    finished = [(name, latest_version(spark, path)) for name, path in written]
    rows = [(name, spark.read.parquet(path).count(), path) for name, path in finished]
    return spark.createDataFrame(rows, "table string, n_rows bigint, path string")


def retail_eda_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end run into the default output folder; returns the manifest."""
    return run_eda(spark, data_dir)
