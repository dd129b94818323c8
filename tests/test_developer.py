"""Developer-survey models and reports against independent SQL, plus edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from surveyspark.plans import developer as dev
from surveyspark.plans import developer_sql as sql
from surveyspark.sources.survey_csv import sanitized_columns
from tests.compare import assert_same

CASES = [
    (dev.ingest_developer_survey_job, sql.INGEST_DEVELOPER_SURVEY_SQL),
    (dev.stage_developer_survey_job, sql.STAGE_DEVELOPER_SURVEY_SQL),
    (dev.survey_responses_fact_job, sql.SURVEY_RESPONSES_FACT_SQL),
    (dev.employment_category_counts_job, sql.EMPLOYMENT_CATEGORY_COUNTS_SQL),
    (dev.language_popularity_job, sql.LANGUAGE_POPULARITY_SQL),
    (dev.ai_sentiment_by_devtype_job, sql.AI_SENTIMENT_BY_DEVTYPE_SQL),
    (dev.experience_distribution_job, sql.EXPERIENCE_DISTRIBUTION_SQL),
    (dev.duplicate_response_ids_job, sql.DUPLICATE_RESPONSE_IDS_SQL),
    (dev.sanitize_headers_job, sql.SANITIZE_HEADERS_SQL),
    (dev.remote_work_by_country_job, sql.REMOTE_WORK_BY_COUNTRY_SQL),
    (dev.ai_usage_by_experience_job, sql.AI_USAGE_BY_EXPERIENCE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_developer_matches_independent_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, query)


def test_employment_category_rules(spark):
    df = spark.createDataFrame(
        [("Student, full-time",), ("part-time;full-time",), ("freelancer",), ("FULL-TIME",),
         (None,), ("Employed, part-time",)], "employment_status string")
    got = [r[0] for r in df.select(dev.employment_category()).collect()]
    assert got == ["full_time", "full_time", "freelance", "other", "other", "part_time"]


def test_cleaning_trims_spaces_only_and_recodes(spark):
    rows = [(1, "\t a ", " b ", "Less than 1 year"), (2, " x", "y ", "More than 50 years"),
            (3, None, None, "7"), (4, "z", "z", None)]
    df = spark.createDataFrame(rows, "response_id long, employment string, country string, "
                                     "years_code_pro string")
    got = sorted(dev.clean_developer_rows(df).collect())
    assert [tuple(r) for r in got] == [(1, "\t a", "b", "0"), (2, "x", "y", "51"),
                                       (3, None, None, "7"), (4, "z", "z", None)]


def test_rows_equal_after_trim_collapse_but_repeated_ids_stay(spark):
    rows = [(1, "Canada ", "a"), (1, "Canada", "a"), (2, "Peru", "a"), (2, "Peru", "b"),
            (None, "X", "a"), (None, "X", "a")]
    df = spark.createDataFrame(rows, "response_id long, country string, age string")
    out = dev.ingest_developer_rows(df)
    assert out.count() == 4
    assert sorted(tuple(r) for r in out.where("response_id = 2").collect()) == [
        (2, "Peru", "a"), (2, "Peru", "b")]


def test_header_collision_fails_naming_both():
    with pytest.raises(ValueError, match="'a b'.*'a.b'"):
        sanitized_columns(["a b", "a.b"])
    assert sanitized_columns(["a b", "é", "ok_1"]) == ["a_b", "_", "ok_1"]


def test_sanitize_headers_lists_every_column(spark, sf001):
    out = dev.sanitize_headers_job(spark, sf001).orderBy("position").collect()
    assert len(out) == 33 and out[0].raw_name == "response_id"
    assert not any(r.changed for r in out)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    fact = dev.developer_fact(spark, sf001)
    got = {r.country: r for r in dev.approx_compensation_quantiles(fact).collect()}
    values = (fact.where(F.col("compensation_yearly_usd").rlike(r"\A[0-9]+\z"))
              .select("country", F.col("compensation_yearly_usd").cast("double").alias("v"))
              .toPandas())
    assert set(got) == set(values["country"].where(values["country"].notna(), None))
    for country, grp in values.groupby("country", dropna=False):
        key = None if (isinstance(country, float) and math.isnan(country)) else country
        vals = sorted(grp["v"])
        n = len(vals)
        row = got[key]
        assert row.n_with_comp == n
        tol = math.ceil(0.01 * n)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(q * n))
            v = getattr(row, name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (key, name, v)
            assert min(abs(r - exact_rank) for r in ranks) <= tol, (key, name)


def test_approx_distinct_ids_within_tolerance(spark, sf001):
    fact = dev.developer_fact(spark, sf001)
    got = dev.approx_distinct_respondents_by_country(fact)
    exact = fact.groupBy("country").agg(F.count_distinct("response_id").alias("d"),
                                         F.count(F.lit(1)).alias("n"))
    for r in got.join(exact, got.country.eqNullSafe(exact.country)).collect():
        assert r.n_rows == r.n and r.d <= r.n_rows
        assert abs(r.approx_distinct_ids - r.d) <= 0.15 * r.d


def test_compensation_by_experience_counts_are_exact(spark, sf001):
    fact = dev.developer_fact(spark, sf001)
    got = dev.compensation_by_experience(fact)
    exact = (fact.where(F.col("compensation_yearly_usd").rlike(r"\A[0-9]+\z"))
             .groupBy("years_coding_professional", "employment_category").count())
    keys = ["years_coding_professional", "employment_category"]
    joined = got.join(exact, [got[k].eqNullSafe(exact[k]) for k in keys])
    assert joined.count() == exact.count() == got.count()
    assert joined.where(F.col("n_with_comp") != F.col("count")).count() == 0
    assert got.where((F.col("p25") > F.col("p50")) | (F.col("p50") > F.col("p75"))).count() == 0
