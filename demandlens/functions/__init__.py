"""Column expressions used across the operators."""

from demandlens.functions.expressions import (
    MISSING_TOKENS,
    bucket_cv,
    coerce_decimal_text,
    markdown_active_count,
    markdown_total,
    nan_to_null,
    null_missing_tokens,
    numeric_text,
    parse_day_first_date,
    safe_ratio,
    signed_log,
    threshold_label,
)

__all__ = [
    "MISSING_TOKENS",
    "bucket_cv",
    "coerce_decimal_text",
    "markdown_active_count",
    "markdown_total",
    "nan_to_null",
    "null_missing_tokens",
    "numeric_text",
    "parse_day_first_date",
    "safe_ratio",
    "signed_log",
    "threshold_label",
]
