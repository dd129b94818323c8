"""Aggregations. Every one is a plain ``groupBy().agg()``, so Spark combines
map-side before the shuffle and a hot key costs one row per map task, not a
skewed reducer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyspark.functions.metrics import (hundredths_to_double, mean_of_hundredths,
                                           percent_hundredths)


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over all (or ``subset``) columns; NULL equals NULL."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """``COUNT(*)`` per key combination; blank and NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reaggregate(df: DataFrame, keys: Sequence[str], weight: str, name: str) -> DataFrame:
    """Sum cell counts up to a coarser grain."""
    return df.groupBy(*keys).agg(F.sum(weight).cast("long").alias(name))


def count_where(cond: Column, weight: Column | None = None) -> Column:
    """Rows (or summed ``weight``) where ``cond`` holds; no match gives 0."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0).cast("long"))),
                      F.lit(0).cast("long"))


def conditional_counts(conditions: Mapping[str, Column],
                       weight: Column | None = None) -> list[Column]:
    """One :func:`count_where` aggregate per named condition, for a single ``agg``."""
    return [count_where(cond, weight).alias(name) for name, cond in conditions.items()]


def weighted_rates(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column],
                   total_name: str = "total", weight: Column | None = None) -> DataFrame:
    """Per group: the total and, per condition, its rounded percentage of the total."""
    counts = df.groupBy(*keys).agg(
        (F.count(F.lit(1)) if weight is None else F.sum(weight)).cast("long").alias(total_name),
        *conditional_counts({f"__{n}": c for n, c in conditions.items()}, weight))
    return counts.select(
        *keys, total_name,
        *[hundredths_to_double(percent_hundredths(f"__{n}", total_name)).alias(n)
          for n in conditions])


def share_of_group(df: DataFrame, partition: Sequence[str], count_col: str,
                   total_name: str, pct_name: str) -> DataFrame:
    """Add the partition total of ``count_col`` and the row's rounded percentage of it.

    Meant for already aggregated rows: the window sees one row per group.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return (df.withColumn(total_name, F.sum(count_col).over(w).cast("long"))
              .withColumn(pct_name, hundredths_to_double(
                  percent_hundredths(count_col, total_name))))


def stage_counts(stages: Sequence[tuple[str, DataFrame]], stage_col: str = "stage",
                 with_columns: bool = True, with_order: bool = False) -> DataFrame:
    """One row per named stage with its row count (and column count), as a DataFrame.

    Each count is an aggregate inside one union plan; nothing is collected.
    """
    parts = []
    for i, (name, df) in enumerate(stages, start=1):
        cols = [F.lit(name).alias(stage_col)]
        if with_order:
            cols.append(F.lit(i).cast("int").alias("stage_order"))
        cols.append(F.count(F.lit(1)).cast("long").alias("n_rows"))
        if with_columns:
            cols.append(F.lit(len(df.columns)).cast("long").alias("n_columns"))
        parts.append(df.agg(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mean_of_shares(df: DataFrame, keys: Sequence[str], share_h: str, name: str,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """Unweighted mean of already rounded shares (held in hundredths), rounded again.

    Computed exactly from the sum and count of the hundredths; the result is a
    DOUBLE with two decimals. ``extra`` aggregates are computed in the same pass.
    """
    g = df.groupBy(*keys).agg(F.sum(share_h).cast("long").alias("_s"),
                              F.count(F.lit(1)).cast("long").alias("_k"), *extra)
    extra_names = [c for c in g.columns if c not in (*keys, "_s", "_k")]
    return g.select(*keys, *extra_names,
                    hundredths_to_double(mean_of_hundredths("_s", "_k")).alias(name))
