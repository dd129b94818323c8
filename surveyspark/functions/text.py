"""Text expressions used by the fixed-width and CSV ingests."""

from __future__ import annotations

import re

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEADER_UNSAFE = re.compile(r"[^a-zA-Z0-9_]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_field(line: Column | str, start: int, width: int) -> Column:
    """1-based substring counted in characters.

    Past the end of the line it yields only the characters present, possibly
    ``''`` -- never NULL for a non-NULL line.
    """
    return F.substring(_col(line), int(start), int(width))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and CRs stay."""
    return F.btrim(_col(c), F.lit(" "))


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip outer spaces (only) from the named columns of ``df``."""
    present = set(df.columns)
    return df.withColumns({c: trim_spaces(c) for c in cols if c in present})


def trim_spaces_and_tabs(c: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(_col(c), F.lit(" \t"))


def is_ascii_digits(c: Column | str) -> Column:
    """True when the value is non-empty and only ASCII digits 0-9."""
    return _col(c).rlike(r"\A[0-9]+\z")


def sanitize_name(name: str) -> str:
    """Replace each character outside ``[A-Za-z0-9_]`` with ``_``, one for one.

    Case is kept and runs are not collapsed, so ``'é'`` becomes ``'_'``.
    """
    return _HEADER_UNSAFE.sub("_", name)
