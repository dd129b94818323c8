"""Projections and row filters. All are narrow and pushed toward the scan by Catalyst."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pick and reorder columns."""
    return df.select(*cols)


def select_renamed(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep ``(source, target)`` columns in the given order under new names; drop the rest."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with every column computed once for each row.

    Filters on computed columns are otherwise moved before them, and compute
    them anew for every condition. That is slow for fields of long lines.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def exclude_codes(df: DataFrame, col: str, codes: Iterable[str]) -> DataFrame:
    """Drop rows whose value is one of ``codes`` (exact match); NULL is dropped too."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(codes)))


def keep_codes(df: DataFrame, col: str, codes: Iterable[str]) -> DataFrame:
    """Keep rows whose value equals one of ``codes`` exactly (no trimming)."""
    return df.where(F.col(col).isin(list(codes)))


def known_segments(df: DataFrame, col: str = "health_risk_segment",
                   unknown: str = "unknown") -> DataFrame:
    """Drop the catch-all segment."""
    return df.where(F.col(col) != unknown)


def suppress_small_groups(df: DataFrame, size_col: str, threshold: int = 100) -> DataFrame:
    """After aggregation, keep groups strictly larger than ``threshold``."""
    return df.where(F.col(size_col) > threshold)


def not_blank(col: str, width: int) -> Column:
    """True unless the value is exactly ``width`` spaces."""
    return F.col(col) != F.lit(" " * width)


def drop_blank_codes(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Drop a row if any field equals its exact all-space blank of the given width.

    Other values pass, including ``''``, tabs and non-answer codes.
    """
    cond = None
    for col, width in widths.items():
        c = not_blank(col, width)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with any missing value among ``cols``."""
    return df.na.drop(how="any", subset=list(cols))
