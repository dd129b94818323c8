"""Model inputs, split, folds, rule evaluation and sampling against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyspark.functions.codes import to_numeric
from surveyspark.operators.sampling import stratified_folds, stratified_split
from surveyspark.plans import features as feat
from surveyspark.plans import features_sql as sql
from tests.compare import assert_same

CASES = [
    (feat.training_rows_job, sql.TRAINING_ROWS_SQL),
    (feat.base_features_job, sql.BASE_FEATURES_SQL),
    (feat.extended_features_job, sql.EXTENDED_FEATURES_SQL),
    (feat.stratified_split_job, sql.STRATIFIED_SPLIT_SQL),
    (feat.stratified_folds_job, sql.STRATIFIED_FOLDS_SQL),
    (feat.feature_summary_job, sql.FEATURE_SUMMARY_SQL),
    (feat.rule_confusion_matrix_job, sql.RULE_CONFUSION_MATRIX_SQL),
    (feat.rule_classification_report_job, sql.RULE_CLASSIFICATION_REPORT_SQL),
    (feat.explanation_sample_job, sql.EXPLANATION_SAMPLE_SQL),
    (feat.training_stage_counts_job, sql.TRAINING_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_independent_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, query)


def test_to_numeric_accepts_plain_numbers_only(spark):
    vals = ["01", " 1", "88", " ", "", "NA", "NaN", "1d", "0x1p3", "\t2\t", "-3.5", "1\n", "+4"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_numeric("v")).collect()]
    assert got == [1.0, 1.0, 88.0, None, None, None, None, None, None, 2.0, -3.5, None, 4.0]


def test_split_sizes_follow_largest_remainder(spark):
    rows = [(i, 0) for i in range(81)] + [(100 + i, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, y int")
    out = stratified_split(df, "y", "k", 0.2, 42)
    counts = {r.y: r.n for r in out.where("is_test").groupBy("y").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 17, 1: 4}


def test_split_and_folds_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"),
                                     (F.col("id") % 7 == 0).cast("int").alias("y"))
    a = stratified_split(df, "y", "k", 0.2, 42, k_folds=5)
    b = stratified_split(df.repartition(13).orderBy(F.rand(3)), "y", "k", 0.2, 42, k_folds=5,
                         bucket_chars=2)
    key = lambda d: sorted((r.k, r.is_test, r.fold) for r in d.collect())
    assert key(a) == key(b)
    train = a.where("not is_test").drop("is_test", "fold")
    refold = stratified_folds(train, "y", "k", 5, 42)
    assert key(a.where("not is_test")) == sorted(
        (r.k, False, r.fold) for r in refold.collect())
    sizes = a.where("not is_test").groupBy("y", "fold").count().collect()
    for y in (0, 1):
        s = sorted(r["count"] for r in sizes if r.y == y)
        assert s[-1] - s[0] <= 1


def test_each_code_is_cut_from_its_line_once(spark):
    line = "".join(f"{i:2d}" for i in range(1, 10))
    lines = spark.createDataFrame([(1, line, "high_risk"), (2, "  " + line[2:], "low_risk"),
                                   (3, line, "unknown"), (4, line[:-2] + " x", "low_risk"),
                                   (5, None, "low_risk")],
                                  f"{feat.KEY} long, line string, {feat.SEGMENT} string")
    fact = lines.select(feat.KEY, feat.SEGMENT,
                        *[F.substring("line", 2 * i + 1, 2).alias(c)
                          for i, c in enumerate(feat.CODE_COLUMNS)])
    found = feat.base_features(feat.training_rows(fact))
    assert [tuple(r) for r in found.collect()] == [(1, *map(float, range(1, 10)), 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("substring(") == len(feat.CODE_COLUMNS)
