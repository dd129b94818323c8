"""Warehouse refresh, data tests, flagship and delivery jobs against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyspark.plans import deliveries, warehouse
from surveyspark.plans import deliveries_sql as dsql
from surveyspark.plans import warehouse_sql as wsql
from surveyspark.plans.health_sql import STATE_HEALTH_RANKING_SQL
from tests.compare import assert_same

CASES = [
    (warehouse.refresh_warehouse_job, wsql.REFRESH_WAREHOUSE_SQL),
    (warehouse.run_data_tests_job, wsql.RUN_DATA_TESTS_SQL),
    (warehouse.flagship_state_ranking_job, STATE_HEALTH_RANKING_SQL),
    (deliveries.cut_layout_fields_job, dsql.CUT_LAYOUT_FIELDS_SQL),
    (deliveries.health_field_profile_job, dsql.HEALTH_FIELD_PROFILE_SQL),
    (deliveries.malformed_health_lines_job, dsql.MALFORMED_HEALTH_LINES_SQL),
    (deliveries.duplicate_health_lines_job, dsql.DUPLICATE_HEALTH_LINES_SQL),
    (deliveries.late_deliveries_by_state_job, dsql.LATE_DELIVERIES_BY_STATE_SQL),
    (deliveries.delivery_file_summary_job, dsql.DELIVERY_FILE_SUMMARY_SQL),
    (deliveries.state_year_counts_job, dsql.STATE_YEAR_COUNTS_SQL),
    (deliveries.state_month_coverage_job, dsql.STATE_MONTH_COVERAGE_SQL),
    (deliveries.late_delivery_trend_job, dsql.LATE_DELIVERY_TREND_SQL),
    (deliveries.risk_by_delivery_lag_job, dsql.RISK_BY_DELIVERY_LAG_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_independent_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, query)


def test_data_tests_fail_where_expected(spark, sf001):
    out = {(r.model, r.column_name, r.check_name): r for r in
           warehouse.run_data_tests_job(spark, sf001).collect()}
    assert len(out) == 11
    failing = {k for k, r in out.items() if not r.passed}
    assert failing == {("staged_developer", "response_id", "not_null"),
                       ("staged_developer", "response_id", "unique"),
                       ("survey_responses", "response_id", "unique")}


def test_quality_counting_rules(spark):
    from surveyspark.operators.quality import Check, run_checks
    df = spark.createDataFrame([(1, "bad"), (1, "bad"), (1, None), (None, "ok"), (None, " ")],
                               "k long, v string")
    rows = {r.check_name: r.failures for r in run_checks({"m": df}, [
        Check("m", "k", "unique"), Check("m", "v", "not_null"),
        Check("m", "v", "accepted_values", ("ok", " "))]).collect()}
    assert rows == {"unique": 1, "not_null": 1, "accepted_values": 1}


def test_short_and_odd_lines_are_cut_not_nulled(spark):
    from surveyspark.plans.health import ingest_lines
    layout = spark.createDataFrame(
        [("state_code", 1, 2, True), ("interview_year", 23, 4, True),
         ("general_health", 101, 1, True), ("income", 204, 2, True)],
        "field_name string, start_pos int, width int, cut_at_ingest boolean")
    line_cut = " 6" + "x" * 20 + " 023" + "y" * 74 + "3"   # 101 characters, income past the end
    lines = spark.createDataFrame(
        [(1, line_cut), (2, ""), (3, "\t6" + " " * 98 + " 4"), (4, "é" + "z" * 99 + "2\r")],
        "line_no long, line string")
    raw = {r.line_no: r for r in ingest_lines(lines, layout).collect()}
    assert (raw[1].state_code, raw[1].interview_year, raw[1].income) == ("6", "023", "")
    assert (raw[2].state_code, raw[2].general_health) == ("", "")
    assert raw[3].state_code == "\t6" and raw[3].general_health == " "
    assert raw[4].general_health == "2" and raw[4].income == ""
    assert all(v is not None for r in raw.values() for v in r)


def test_general_health_filter_and_segments(spark):
    from surveyspark.plans.health import FACT_COLUMNS, health_outcomes
    codes = ["1", "2", "3", "4", "5", " ", "", "8", " 4", "7", "9", None]
    cols = {c: F.lit("x") for c in FACT_COLUMNS if c != "general_health"}
    df = (spark.createDataFrame([(i, c) for i, c in enumerate(codes)],
                                "line_no long, general_health string").withColumns(cols))
    got = {r.general_health: r.health_risk_segment for r in health_outcomes(df).collect()}
    assert got == {"1": "low_risk", "2": "low_risk", "3": "medium_risk", "4": "high_risk",
                   "5": "high_risk", " ": "unknown", "": "unknown", "8": "unknown",
                   " 4": "unknown"}


def test_interview_dates_and_lags(spark):
    layout = spark.createDataFrame(
        [("state_code", 1, 2, True), ("interview_month", 3, 2, False),
         ("interview_day", 5, 2, False), ("interview_year", 7, 4, False)],
        "field_name string, start_pos int, width int, cut_at_ingest boolean")
    lines = spark.createDataFrame(
        [(1, "0601012023", "2023-05-01 00:00:00"), (2, "0602302023", "2023-05-01 00:00:00"),
         (3, "0601010023", "2023-05-01 00:00:00"), (4, "07011 2023", "2023-01-02 23:59:59")],
        "line_no long, line string, ts string").withColumn("received_at", F.to_timestamp("ts"))
    out = {r.state_code: r for r in deliveries.late_deliveries_by_state(lines, layout).collect()}
    # 2023-01-01 is 120 days before delivery; year 0023 is a valid (very old) date;
    # February 30 is not a date.
    assert (out["06"].n_lines, out["06"].n_undated, out["06"].n_late) == (3, 1, 2)
    assert out["06"].late_pct == 100.0 and out["06"].max_lag_days_seen > 700000
    assert out["07"].n_undated == 1 and out["07"].late_pct is None
