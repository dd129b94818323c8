"""Health reports against independent SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from surveyspark.plans import health, reports
from surveyspark.plans import health_sql as sql
from tests.compare import assert_same

CASES = [
    (health.ingest_health_records_job, sql.INGEST_HEALTH_RECORDS_SQL),
    (health.stage_health_job, sql.STAGE_HEALTH_SQL),
    (health.health_outcomes_fact_job, sql.HEALTH_OUTCOMES_FACT_SQL),
    (reports.state_health_ranking_job, sql.STATE_HEALTH_RANKING_SQL),
    (reports.risk_by_income_job, sql.RISK_BY_INCOME_SQL),
    (reports.cohort_behavior_job, sql.COHORT_BEHAVIOR_SQL),
    (reports.cohort_behavior_all_incomes_job, sql.COHORT_BEHAVIOR_ALL_INCOMES_SQL),
    (reports.cohort_behavior_by_state_job, sql.COHORT_BEHAVIOR_BY_STATE_SQL),
    (reports.cohort_behavior_by_sex_job, sql.COHORT_BEHAVIOR_BY_SEX_SQL),
    (reports.risk_share_within_income_job, sql.RISK_SHARE_WITHIN_INCOME_SQL),
    (reports.health_cell_counts_job, sql.HEALTH_CELL_COUNTS_SQL),
    (reports.state_segment_shares_job, sql.STATE_SEGMENT_SHARES_SQL),
    (reports.risk_by_age_sex_job, sql.RISK_BY_AGE_SEX_SQL),
    (reports.risk_by_bmi_category_job, sql.RISK_BY_BMI_CATEGORY_SQL),
    (reports.chronic_conditions_by_segment_job, sql.CHRONIC_CONDITIONS_BY_SEGMENT_SQL),
    (reports.chronic_conditions_by_income_job, sql.CHRONIC_CONDITIONS_BY_INCOME_SQL),
    (reports.income_risk_gradient_job, sql.INCOME_RISK_GRADIENT_SQL),
    (reports.segment_behavior_gap_job, sql.SEGMENT_BEHAVIOR_GAP_SQL),
    (reports.state_extremes_job, sql.STATE_EXTREMES_SQL),
    (reports.state_trend_by_interview_year_job, sql.STATE_TREND_BY_INTERVIEW_YEAR_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_independent_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_independent_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def test_bmi_quantiles_within_rank_tolerance(spark, sf001):
    import math

    from pyspark.sql import functions as F

    from surveyspark.plans.health import health_fact, known_rows
    fact = health_fact(spark, sf001)
    got = {r.state_code: r for r in reports.approx_bmi_quantiles_by_state(fact).collect()}
    values = (known_rows(fact).where(F.col("bmi").rlike(r"\A[0-9]{4}\z"))
              .select("state_code", (F.col("bmi").cast("double") / 100).alias("v")).toPandas())
    assert set(got) == set(values["state_code"])
    for state, grp in values.groupby("state_code"):
        vals = sorted(grp["v"])
        n = len(vals)
        row = got[state]
        assert row.n_with_bmi == n
        for q, v in ((0.5, row.bmi_p50), (0.9, row.bmi_p90)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= math.ceil(0.01 * n)
