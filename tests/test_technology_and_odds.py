"""Technology reports, age adjustment and odds ratios."""

from __future__ import annotations

import numpy as np
import pytest

from surveyspark.plans import (developer, health_sql, odds, reports, technology, technology_sql,
                               warehouse, warehouse_sql)
from surveyspark.plans.features import extended_features_job
from tests.compare import assert_same

CASES = [
    (technology.technology_pairs_job, technology_sql.TECHNOLOGY_PAIRS_SQL),
    (technology.workforce_report_job, technology_sql.WORKFORCE_REPORT_SQL),
    (warehouse.publish_tested_responses_job, warehouse_sql.PUBLISH_TESTED_RESPONSES_SQL),
    (reports.age_adjusted_state_risk_job, health_sql.AGE_ADJUSTED_STATE_RISK_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_independent_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, query)


def test_failing_responses_are_kept_apart_and_a_failed_test_publishes_nothing(
        spark, odd_dir, scratch, monkeypatch):
    staged = developer.stage_developer(developer.raw_developer(spark, odd_dir))
    paths = f"{scratch}/published", f"{scratch}/quarantine"
    published = warehouse.publish_tested_responses(staged, *paths)
    kept, apart = published.count(), spark.read.parquet(paths[1])
    assert kept + apart.count() == staged.count()
    assert apart.drop("reason").exceptAll(staged).isEmpty()
    impossible = warehouse.Check("survey_responses", "employment_category", "accepted_values", ())
    monkeypatch.setattr(warehouse, "DECLARED_CHECKS", (impossible,))
    with pytest.raises(ValueError, match="employment_category"):
        warehouse.publish_tested_responses(staged.limit(3), *paths)
    assert spark.read.parquet(paths[0]).count() == kept


def test_fitted_probabilities_add_up_to_the_high_risk_rows(spark, sf001):
    rows = extended_features_job(spark, sf001).toPandas()
    got = {r.term: r for r in odds.high_risk_odds_ratios_job(spark, sf001).collect()}
    factors = np.column_stack([rows.exercise_num == 1, rows.smoking_num == 1, rows.high_bmi,
                               rows.senior, rows.low_income]).astype(float)
    logs = factors @ np.log([got[f].odds_ratio for f in odds.FACTORS])
    p = 1 / (1 + np.exp(-logs - np.log(got["intercept"].odds_ratio)))
    assert p.sum() == pytest.approx(rows.is_high_risk.sum())
    for factor in factors.T:
        assert (p * factor).sum() == pytest.approx((rows.is_high_risk * factor).sum())
    assert all(r.ci_low < r.odds_ratio < r.ci_high for r in got.values())


def test_no_fit_when_a_factor_never_varies_or_decides_alone():
    both = np.array([[1.0, 0.0], [1.0, 1.0]])
    assert odds.fit_logistic(both[:1], np.array([3.0]), np.array([9.0])) is None
    assert odds.fit_logistic(both, np.array([0.0, 5.0]), np.array([4.0, 5.0])) is None
    assert odds.fit_logistic(both, np.array([3.0, 5.0]), np.array([3.0, 5.0])) is None
    coefficients, _ = odds.fit_logistic(both, np.array([1.0, 4.0]), np.array([4.0, 5.0]))
    assert np.exp(coefficients) == pytest.approx([1 / 3, 12])
