"""Exact percentages and rounding.

Rounding a DOUBLE at an exact half depends on the engine and on binary
representation (23 of 4,000 is 0.575%). Every percentage here is therefore
computed in integer hundredths from the exact ratio, rounded half away from
zero, and divided by 100 only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark.functions.text import _col


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero; NULL (never an error) when b is 0."""
    return F.call_function("div", _col(a).cast("long"),
                           F.nullif(_col(b).cast("long"), F.lit(0).cast("long")))


def percent_hundredths(part: Column | str, total: Column | str) -> Column:
    """round(100 * part / total, 2) * 100 as an exact BIGINT; NULL when total is 0.

    Valid for non-negative counts: ``(20000 * part + total) div (2 * total)``.
    """
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    return int_div(F.lit(20000).cast("long") * p + t, F.lit(2).cast("long") * t)


def hundredths_to_double(h: Column | str) -> Column:
    """Integer hundredths to a DOUBLE with two decimals."""
    return (_col(h).cast("double") / F.lit(100.0))


def rounded_percentage(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded to 2 decimals, halves away from zero."""
    return hundredths_to_double(percent_hundredths(part, total))


def mean_of_hundredths(sum_h: Column | str, count: Column | str) -> Column:
    """Mean of values held in hundredths, itself rounded to hundredths (half up)."""
    s = _col(sum_h).cast("long")
    n = _col(count).cast("long")
    return int_div(F.lit(2).cast("long") * s + n, F.lit(2).cast("long") * n)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as DOUBLE, NULL when b is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Alias of :func:`rounded_percentage`: 100 * part / total to 2 decimals, exactly."""
    return rounded_percentage(part, total)


def round_metric(c: Column | str, scale: int = 2) -> Column:
    """Round a DOUBLE with halves away from zero (for values that are not exact ratios)."""
    return F.round(_col(c), scale)
