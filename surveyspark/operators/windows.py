"""Window functions over aggregated rows.

These run after a ``groupBy`` has reduced respondents to one row per group,
so even the global orderings (no partition) see only a few rows per group
key. They are never applied to respondent-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from surveyspark.functions.metrics import int_div


def _spec(partition: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*order) if order else w


def row_number_within(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """1, 2, 3 ... within each partition; the order must include a tie-breaker."""
    return F.row_number().over(_spec(partition, order)).cast("long")


def rank_by(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    """Rank with gaps; equal values share a rank."""
    return F.rank().over(_spec(partition, order)).cast("long")


def previous_value(col: str, order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    """The preceding row's value; NULL on the first row."""
    return F.lag(col).over(_spec(partition, order))


def change_from_previous(col: str, order: Sequence[Column],
                         partition: Sequence[str] = ()) -> Column:
    """The value minus the preceding row's value; NULL on the first row.

    On integer hundredths the difference is exact, so no second rounding is needed.
    """
    return F.col(col) - previous_value(col, order, partition)


def percentile_hundredths(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """100 * (rank - 1) / (n - 1) in exact hundredths (half up); 0 for a lone row."""
    r = F.rank().over(_spec(partition, order)).cast("long")
    n = F.count(F.lit(1)).over(_spec(partition, ())).cast("long")
    return F.coalesce(int_div(F.lit(20000).cast("long") * (r - 1) + (n - 1),
                              F.lit(2).cast("long") * (n - 1)),
                      F.lit(0).cast("long"))


def tile_within(partition: Sequence[str], order: Sequence[Column], n: int = 2) -> Column:
    """Split each partition into ``n`` tiles; sizes differ by at most one, larger first."""
    return F.ntile(n).over(_spec(partition, order)).cast("long")


def share_within(count_col: str, partition: Sequence[str]) -> Column:
    """Sum of ``count_col`` over the whole partition (no ordering, no frame)."""
    return F.sum(count_col).over(_spec(partition, ())).cast("long")


def value_at(col: Column, partition: Sequence[str] = ()) -> Column:
    """The single non-NULL value of ``col`` within the partition (e.g. a baseline row)."""
    return F.max(col).over(_spec(partition, ()))


def percentile_within(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """100 * (rank - 1) / (n - 1) rounded to 2 decimals (exactly); 0 for a lone row."""
    return percentile_hundredths(partition, order).cast("double") / F.lit(100.0)


def over_count_histogram(df: DataFrame, count_col: str, rank_col: str | None = None,
                         total_col: str | None = None,
                         marker: Column | None = None, marker_col: str | None = None,
                         by: Sequence[str] = ()) -> DataFrame:
    """Global rank, total and marker value for aggregated rows, without a global window.

    Windows with no partition move every row into one task. Here the rows are
    first reduced to the histogram of their counts: groups that split N rows
    can only have about sqrt(2N) different counts, so even billions of
    groups give a histogram small enough for one task. On that histogram:

    * ``rank_col``: 1 + the number of groups with a larger count (rank with gaps,
      highest count first);
    * ``total_col``: the sum of the counts over all groups;
    * ``marker_col``: the count of the row where ``marker`` is true (e.g. a
      totals row), spread to every row.

    The results are joined back on the count value; the histogram's bounded
    size lets it be broadcast, so the many groups with a count of one stay
    where they are. ``by`` names columns without NULLs and with few values,
    each with a histogram of its own.
    """
    aggs = [F.count(F.lit(1)).cast("long").alias("_groups")]
    if marker is not None:
        aggs.append(F.max(F.when(marker, F.col(count_col))).alias("_marker"))
    hist = df.groupBy(*by, count_col).agg(*aggs)
    everything = Window.partitionBy(*by)
    extra = []
    if rank_col:
        above = everything.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn(rank_col, (F.coalesce(F.sum("_groups").over(above), F.lit(0))
                                          + 1).cast("long"))
        extra.append(rank_col)
    if total_col:
        hist = hist.withColumn(total_col, F.sum(F.col(count_col) * F.col("_groups"))
                               .over(everything).cast("long"))
        extra.append(total_col)
    if marker is not None and marker_col:
        hist = hist.withColumn(marker_col, F.max("_marker").over(everything))
        extra.append(marker_col)
    return df.join(F.broadcast(hist.select(*by, count_col, *extra)), [*by, count_col])
