"""Survey-code expressions: recoding, bucketing, flags and numeric coercion.

Survey answers arrive as fixed-width code strings. Codes are compared as exact
strings (no trimming), so ``' 4'`` is not ``'4'``. Everything is a chain of
``when`` expressions, which Catalyst folds and code-generates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark.functions.text import _col, trim_spaces_and_tabs

# A code reads as a number when it is an optional sign, ASCII digits and an
# optional fraction, after stripping outer spaces and tabs.
NUMERIC_CODE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact (case-sensitive) values; every other value, NULL included, stays."""
    col = _col(c)
    out = None
    for src, dst in mapping.items():
        out = (F.when(col == src, F.lit(dst)) if out is None
               else out.when(col == src, F.lit(dst)))
    return col if out is None else out.otherwise(col)


def bucket_codes(c: Column | str, buckets: Sequence[tuple[Iterable[str], str]],
                 default: str) -> Column:
    """First bucket whose code list holds the exact value wins; else ``default``."""
    col = _col(c)
    out = None
    for codes, label in buckets:
        cond = col.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def categorize_text(c: Column | str, rules: Sequence[tuple[str, str]],
                    default: str) -> Column:
    """First case-sensitive substring rule that matches wins; NULL gives ``default``."""
    col = _col(c)
    out = None
    for needle, label in rules:
        cond = F.coalesce(F.contains(col, F.lit(needle)), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def binary_label(c: Column | str, positive: str) -> Column:
    """1 when the value equals ``positive``, else 0 (NULL included), as INT."""
    return F.when(_col(c) == positive, F.lit(1)).otherwise(F.lit(0)).cast("int")


def to_numeric(c: Column | str) -> Column:
    """Parse a code as DOUBLE; anything that is not a plain decimal number is NULL.

    Guards the cast with a pattern so ``'NaN'``, ``'1d'``, ``'0x1p3'`` and
    blanks become missing instead of parsing (or failing under ANSI mode).
    """
    s = trim_spaces_and_tabs(_col(c))
    return F.when(s.rlike(NUMERIC_CODE_PATTERN), s.try_cast("double"))


def all_of_flag(*conditions: Column) -> Column:
    """1 when every condition is true, else 0 (a NULL condition counts as false)."""
    cond = conditions[0]
    for extra in conditions[1:]:
        cond = cond & extra
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flag(c: Column | str, op: str, value: float) -> Column:
    """1 when ``c <op> value`` holds, else 0; a missing input gives 0."""
    col = _col(c)
    ops = {">=": col >= value, ">": col > value, "<=": col <= value,
           "<": col < value, "==": col == value}
    return all_of_flag(ops[op])


def sum_feature(*cols: Column | str) -> Column:
    """Sum of numeric features; missing if any input is missing."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def interaction_feature(a: Column | str, b: Column | str) -> Column:
    """Product of two numeric features."""
    return _col(a) * _col(b)
