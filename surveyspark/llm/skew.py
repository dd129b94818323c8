"""Joins on keys that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows``, grouped by integer key ``columns``, with these as new values.

    Spark can split a hot key of a join only when both sides come from a
    shuffle made for the join. Rows just grouped by the key are not shuffled
    again; with recomputed keys they are.
    """
    return rows.withColumns({c: F.col(c).bitwiseXOR(F.lit(0)) for c in columns})
