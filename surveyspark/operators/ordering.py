"""Ordering, top-k and reproducible sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyspark.sources.tables import checkpointed


def order_report(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Final report ordering (a global sort; reports are small after aggregation)."""
    return df.orderBy(*keys)


def seeded_hash(key: Column | str, seed: int) -> Column:
    """A pseudo-random order key fixed by ``seed`` and the row key alone.

    MD5 of ``'<seed>:<key>'`` as hex text: the same in every engine, under any
    row order, partitioning or cluster size.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def explanation_sample(df: DataFrame, key: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """The first ``n`` rows in the seeded pseudo-random order (all rows if fewer).

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best ``n``
    and only those reach the final merge, so the cost is one scan.
    """
    h = seeded_hash(key, seed)
    return df.orderBy(h, F.col(key)).limit(n)


def rank_features(spark: SparkSession, names: Sequence[str], values: Sequence[float],
                  labels: Mapping[str, str]) -> DataFrame:
    """Feature scores as rows with display names, ranked highest first (ties by name)."""
    rows = [(n, labels[n], float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, display_name string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return df.withColumn("importance_rank", rank.cast("int"))


def numbered_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with the place of each row in ``order`` as ``name``, starting at 1.

    Rows are dealt to tasks by ranges of the order and numbered there; the rows
    of earlier ranges are added. Unlike a window over all rows, this sends no
    more than a range to a task. ``order`` must leave no ties.
    """
    in_task = F.monotonically_increasing_id()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                          .withColumns({"_part": F.shiftright(in_task, 33), "_place":
                                        in_task.bitwiseAND(F.lit((1 << 33) - 1)) + 1}))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(before), "_part")  # one row for each task
            .withColumn(name, F.col("_before") + F.col("_place"))
            .drop("_part", "_place", "_before"))
