"""Hand-built edge cases for the reports and exact percentages."""

from __future__ import annotations


from surveyspark.functions.metrics import rounded_percentage
from surveyspark.plans import reports
from surveyspark.plans.health import FACT_COLUMNS, SEGMENT

FACT_SCHEMA = ", ".join([f"{c} string" for c in FACT_COLUMNS] + [f"{SEGMENT} string"])


def fact_rows(spark, rows: list[dict]):
    """A fact table from partial rows; unspecified codes are '1'."""
    full = [tuple(r.get(c, "1") for c in (*FACT_COLUMNS, SEGMENT)) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_rounding_is_exact_at_halves(spark):
    df = spark.createDataFrame([(23, 4000), (1, 8), (2, 3), (0, 5), (1, 0)], "p long, t long")
    got = [r[0] for r in df.select(rounded_percentage("p", "t")).collect()]
    assert got == [0.58, 12.5, 66.67, 0.0, None]


def test_mean_of_cell_shares_is_not_the_segment_share(spark):
    rows = ([{"income": "05", "education": "1", SEGMENT: "low_risk"}] * 30
            + [{"income": "05", "education": "2", SEGMENT: "low_risk"}] * 10
            + [{"income": "05", "education": "3", SEGMENT: "high_risk"}] * 60)
    out = {r[SEGMENT]: r for r in reports.risk_by_income(fact_rows(spark, rows)).collect()}
    assert (out["high_risk"].total_respondents, out["high_risk"].avg_pct_within_income,
            out["high_risk"].rank_within_income_group) == (60, 60.0, 1)
    assert (out["low_risk"].total_respondents, out["low_risk"].avg_pct_within_income,
            out["low_risk"].rank_within_income_group) == (40, 20.0, 2)


def test_small_states_are_suppressed_before_ranks_and_lags(spark):
    rows = ([{"state_code": "01", SEGMENT: "low_risk"}] * 100
            + [{"state_code": "02", SEGMENT: "high_risk"}] * 101)
    out = reports.state_health_ranking(fact_rows(spark, rows)).collect()
    assert [r.state_code for r in out] == ["02"]
    assert out[0].prev_state_high_risk_pct is None and out[0].diff_from_prev_state is None


def test_equal_percentages_share_a_rank(spark):
    rows = []
    for state, high in (("01", 60), ("02", 60), ("03", 40)):
        rows += [{"state_code": state, SEGMENT: "high_risk"}] * high
        rows += [{"state_code": state, SEGMENT: "low_risk"}] * (200 - high)
    out = {r.state_code: r for r in reports.state_health_ranking(fact_rows(spark, rows)).collect()}
    assert [out[s].high_risk_rank for s in ("01", "02", "03")] == [1, 1, 3]
    assert out["03"].diff_from_prev_state == -10.0


def test_cohort_income_codes_are_exact_strings(spark):
    rows = ([{"income": "01", SEGMENT: "low_risk"}] * 5
            + [{"income": "02", SEGMENT: "high_risk"}] * 5)
    fact = fact_rows(spark, rows)
    assert reports.cohort_behavior(fact, incomes=("1", "2")).count() == 0
    out = reports.cohort_behavior(fact).collect()
    assert len(out) == 2
    for r in out:
        assert (r.exercise_percentile, r.smoking_percentile, r.size_quartile) == (0.0, 0.0, 1)


def test_blank_general_health_rows_are_unknown_and_excluded_from_known(spark):
    rows = ([{"state_code": "01", "general_health": " ", SEGMENT: "unknown"}] * 3
            + [{"state_code": "01", SEGMENT: "low_risk"}] * 2)
    shares = {r[SEGMENT]: r for r in reports.state_segment_shares(fact_rows(spark, rows)).collect()}
    assert shares["unknown"].n == 3 and shares["unknown"].share_pct == 60.0
    cells = reports.health_cell_counts(fact_rows(spark, rows)).collect()
    assert sum(r.cohort_size for r in cells) == 2


def test_quartiles_split_evenly_with_larger_tiles_first(spark):
    rows = []
    for i, size in enumerate((9, 8, 7, 6, 5)):
        rows += [{"income": f"{i + 1:02d}", SEGMENT: "low_risk"}] * size
    out = reports.cohort_behavior_all_incomes(fact_rows(spark, rows)).collect()
    assert [r.size_quartile for r in out] == [1, 1, 2, 3, 4]
    assert [r.total_in_cohort for r in out] == [9, 8, 7, 6, 5]


def test_age_adjustment_changes_nothing_where_ages_are_standard(spark):
    from surveyspark.plans.reports import age_adjusted_state_risk
    # 40.625% of each age group, so of the state too: an exact half at the third decimal.
    rows = [("01", age, "high_risk" if i % 32 < 13 else "low_risk")
            for age, n in (("01", 32), ("02", 96), ("03", 64), ("04", 160)) for i in range(n)]
    fact = spark.createDataFrame(rows, "state_code string, age_group string, "
                                       "health_risk_segment string")
    row = age_adjusted_state_risk(fact).first()
    assert row.crude_pct == row.adjusted_pct == 40.63
