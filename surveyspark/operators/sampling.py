"""Exact, reproducible stratified splits and folds at any scale.

Rows of each class are ordered by a seeded hash of their key, so the order
depends only on the seed and the key -- never on row order, partitioning or
cluster size. A class-wide ``row_number`` would put each class into one
task; instead the hash's leading hex characters cut every class into
``16 ** bucket_chars`` even buckets:

1. count rows per (class, bucket) -- a map-side combined aggregate whose
   size is bounded by classes x buckets, whatever the data size (the class
   sizes, and so the test quotas, come from the same table);
2. turn the counts into running offsets on that small table;
3. number rows within their (class, bucket) and add the bucket's offset.

The result equals a per-class ``row_number`` over the hash order, with one
shuffle of the (narrow) input spread over all buckets. The offsets table is
joined without a hint: adaptive execution measures it at run time and
broadcasts it when it is small (it has classes x buckets rows); otherwise
the sort-merge join shares its (class, bucket) partitioning with the window.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyspark.functions.metrics import int_div
from surveyspark.operators.ordering import seeded_hash


def _keyed(df: DataFrame, key: str, seed: int, bucket_chars: int) -> DataFrame:
    h = seeded_hash(key, seed)
    return df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, bucket_chars))


def _bucket_counts(keyed: DataFrame, label: str) -> DataFrame:
    return keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).cast("long").alias("bucket_rows"))


def _ranked(keyed: DataFrame, counts: DataFrame, label: str, key: str,
            rank_col: str) -> DataFrame:
    w = (Window.partitionBy(label).orderBy("_b")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = counts.withColumn("bucket_offset",
                                F.sum("bucket_rows").over(w) - F.col("bucket_rows")).select(
        label, "_b", "bucket_offset")
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (keyed.join(offsets, [label, "_b"])
            .withColumn(rank_col, F.col("bucket_offset") + F.row_number().over(within)))


def rank_within_class(df: DataFrame, label: str, key: str, seed: int,
                      bucket_chars: int = 4, rank_col: str = "class_rank") -> DataFrame:
    """Add the 1-based rank of each row within its class in seeded-hash order."""
    keyed = _keyed(df, key, seed, bucket_chars)
    ranked = _ranked(keyed, _bucket_counts(keyed, label), label, key, rank_col)
    return ranked.select(*df.columns, rank_col)


def quotas_from_counts(class_counts: DataFrame, label: str, test_size: float,
                       count_col: str = "n_c") -> DataFrame:
    """Test rows per class: t = ceil(test_size * n) shared by largest remainder.

    Class c gets floor(n_c * t / n); the rows left over go one each to the
    classes with the largest remainders (ties to the smaller label). Integer
    arithmetic throughout, with ``test_size`` read as an exact fraction.
    """
    frac = Fraction(test_size).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    everything = Window.partitionBy()
    n = F.sum(count_col).over(everything)
    t = int_div(n * num + (den - 1), F.lit(den))
    q = (class_counts.withColumn("n", n).withColumn("t", t)
         .withColumn("floor_c", int_div(F.col(count_col) * F.col("t"), F.col("n")))
         .withColumn("rem_c", F.col(count_col) * F.col("t") - F.col("floor_c") * F.col("n")))
    q = q.withColumn("left_over", F.col("t") - F.sum("floor_c").over(everything))
    q = q.withColumn("rem_rank", F.row_number().over(
        Window.partitionBy().orderBy(F.desc("rem_c"), F.asc(label))))
    return q.select(label, (F.col("floor_c") + F.when(F.col("rem_rank") <= F.col("left_over"), 1)
                            .otherwise(0)).cast("long").alias("quota"))


def class_quotas(df: DataFrame, label: str, test_size: float) -> DataFrame:
    """Per-class test quotas of ``df`` (see :func:`quotas_from_counts`)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n_c"))
    return quotas_from_counts(counts, label, test_size)


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2,
                     seed: int = 42, k_folds: int | None = None,
                     bucket_chars: int = 4, folds: Mapping[str, int] | None = None) -> DataFrame:
    """Add ``is_test``; with ``k_folds``, also ``fold`` for training rows (NULL for test).

    ``folds`` maps further column names to fold counts, all numbered from the
    same ranking. Test rows are each class's first ``quota`` rows in
    seeded-hash order, so the training rows keep their hash order after them:
    a training row's rank among the training rows of its class is its class
    rank minus the quota, and folds follow from it without a second ranking.
    The class sizes come from the same (class, bucket) counts as the offsets,
    so the input is aggregated once.
    """
    keyed = _keyed(df, key, seed, bucket_chars)
    counts = _bucket_counts(keyed, label)
    class_counts = counts.groupBy(label).agg(F.sum("bucket_rows").cast("long").alias("n_c"))
    quotas = quotas_from_counts(class_counts, label, test_size)
    ranked = _ranked(keyed, counts, label, key, "class_rank")
    out = ranked.join(quotas, [label]).withColumn("is_test", F.col("class_rank") <= F.col("quota"))
    wanted = dict(folds or {})
    if k_folds:
        wanted = {"fold": k_folds, **wanted}
    for name, k in wanted.items():
        out = out.withColumn(name, F.when(~F.col("is_test"), F.pmod(
            F.col("class_rank") - F.col("quota") - 1, F.lit(k)).cast("int")))
    return out.select(*df.columns, "is_test", *wanted)


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     bucket_chars: int = 4) -> DataFrame:
    """Add ``fold``: within each class the r-th row in seeded-hash order gets (r - 1) mod k."""
    ranked = rank_within_class(df, label, key, seed, bucket_chars)
    return ranked.withColumn("fold", F.pmod(F.col("class_rank") - 1, F.lit(k)).cast("int")).drop(
        "class_rank")
