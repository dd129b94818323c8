"""Declared data checks with the counting rules of generic column tests.

Each check yields ``(model, column_name, check_name, failures, passed)``:

* ``not_null``: rows where the column is NULL (empty and blank strings pass);
* ``unique``: distinct non-NULL values that occur more than once;
* ``accepted_values``: distinct non-NULL values outside the list.

Not-null and accepted-values checks of one model share a single aggregate
pass; each uniqueness check is one ``groupBy`` whose map-side combine keeps a
hot value to one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str  # not_null | unique | accepted_values
    values: tuple[str, ...] = field(default_factory=tuple)


def check_not_null(col: str) -> Column:
    return F.count_if(F.col(col).isNull()).cast("long")


def check_accepted_values(col: str, values: Sequence[str]) -> Column:
    c = F.col(col)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(values)), c)).cast("long")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row, ``failures``: distinct non-NULL values seen more than once."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.count_if(F.col("n") > 1).cast("long").alias("failures")))


def _row(df: DataFrame, model: str, col: str, check: str, failures: Column) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                     F.lit(check).alias("check_name"), failures.alias("failures"))


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run all checks and return one result row per check."""
    parts: list[DataFrame] = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        scalar = [c for c in mine if c.name in ("not_null", "accepted_values")]
        if scalar:
            aggs = []
            for i, c in enumerate(scalar):
                expr = (check_not_null(c.column) if c.name == "not_null"
                        else check_accepted_values(c.column, c.values))
                aggs.append(expr.alias(f"c{i}"))
            one = df.agg(*aggs)
            stacked = F.inline(F.array(*[
                F.struct(F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"),
                         F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(scalar)]))
            parts.append(one.select(F.lit(model).alias("model"), stacked))
        for c in mine:
            if c.name == "unique":
                parts.append(_row(check_unique(df, c.column), model, c.column, "unique",
                                  F.col("failures")))
            elif c.name not in ("not_null", "accepted_values"):
                raise ValueError(f"unknown check {c.name!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
