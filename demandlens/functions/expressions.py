"""Column expressions: parsing, coercion, safe arithmetic and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; there is no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet exports use for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "-", "#N/A", "n/a"]

# Day/month/four-digit-year, zero padding optional.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(c: Column | str) -> Column:
    """NULL for the usual missing-value tokens, the text otherwise."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def parse_day_first_date(c: Column | str) -> Column:
    """Parse day/month/year text into a date; anything else becomes NULL.

    Both ``05/02/2021`` and ``5/2/2021`` give 2021-02-05. Impossible calendar
    days (``31/02/2021``), two-digit years and other layouts give NULL
    rather than an error, so that the caller can quarantine the row.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def numeric_text(c: Column | str) -> Column:
    """Keep text that is a plain decimal number, NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c)


def coerce_decimal_text(c: Column | str) -> Column:
    """Text to double; tokens, thousands separators and letters become NULL.

    A bare cast would accept ``NaN`` and ``1d`` (a Java double suffix), so the
    text is checked against a plain decimal pattern first.
    """
    return numeric_text(c).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """Replace floating NaN by NULL (in Spark ``NaN > 0`` is true)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def signed_log(c: Column | str) -> Column:
    """sign(x) * ln(1 + |x|): a log scale that keeps zero and negatives."""
    c = _col(c)
    return F.signum(c) * F.log1p(F.abs(c))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def markdown_total(cols: Sequence[str]) -> Column:
    """Sum of the markdown amounts with missing values counted as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def markdown_active_count(cols: Sequence[str]) -> Column:
    """How many markdown columns hold an amount above 0 (NULL counts as not)."""
    count = F.lit(0)
    for c in cols:
        count = count + F.coalesce((F.col(c) > 0).cast("int"), F.lit(0))
    return count


def threshold_label(x: Column | str, cut: Column, above: str, below: str) -> Column:
    """``above`` when x >= cut, else ``below``; a NULL takes ``below``."""
    return F.when(_col(x) >= cut, F.lit(above)).otherwise(F.lit(below))


def bucket_cv(cv: Column | str, low: Column, high: Column) -> Column:
    """Stability tier of a coefficient of variation given two cut points."""
    cv = _col(cv)
    return (F.when(cv.isNull(), F.lit("Unknown"))
            .when(cv <= low, F.lit("Stable"))
            .when(cv <= high, F.lit("Semi-Volatile"))
            .otherwise(F.lit("Highly Volatile")))
