"""Property checks: exact rounding, numeric codes, and invariance under row order."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveyspark.functions.codes import to_numeric
from surveyspark.functions.metrics import mean_of_hundredths, rounded_percentage
from surveyspark.plans import reports
from surveyspark.plans.health import (health_fact, health_layout, health_lines,
                                     health_outcomes, ingest_lines, stage_health)


def _exact_pct(part: int, total: int) -> float:
    value = Fraction(100 * part, total)
    hundredths = (value * 100 + Fraction(1, 2)).__floor__()
    return hundredths / 100


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=50,
                max_size=50))
def test_percentages_round_the_exact_ratio(spark, pairs):
    pairs = [(min(p, t), t) for p, t in pairs] + [(23, 4000), (1, 8), (5, 16), (1, 3)]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(rounded_percentage("p", "t")).collect()]
    assert got == [float(_exact_pct(p, t)) for p, t in pairs]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**4)), min_size=50,
                max_size=50))
def test_mean_of_hundredths_rounds_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(mean_of_hundredths("s", "n")).collect()]
    want = [int((Decimal(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            for s, n in pairs]
    assert got == want


_NUMERIC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t0123456789.+-eENaxd\r\n", max_size=6), min_size=80,
                max_size=80))
def test_numeric_codes_follow_the_plain_decimal_rule(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(to_numeric("c")).collect()]
    for code, value in zip(codes, got):
        stripped = code.strip(" \t")
        if _NUMERIC.fullmatch(stripped):
            assert value == float(stripped), code
        else:
            assert value is None, code


def test_reports_do_not_depend_on_row_order_or_partitioning(spark, sf001):
    layout = health_layout(spark, sf001)
    shuffled = health_lines(spark, sf001).orderBy(F.rand(11)).repartition(7)
    fact_a = health_fact(spark, sf001)
    fact_b = health_outcomes(stage_health(ingest_lines(shuffled, layout)))
    for report in (reports.state_health_ranking, reports.risk_by_income,
                   reports.cohort_behavior_all_incomes, reports.income_risk_gradient):
        a = sorted(map(tuple, report(fact_a).collect()), key=str)
        b = sorted(map(tuple, report(fact_b).collect()), key=str)
        assert a == b, report.__name__


def test_count_histogram_rank_and_total_match_windows(spark):
    from pyspark.sql.window import Window

    from surveyspark.operators.windows import over_count_histogram
    rows = [(f"g{i}", (i * 7919) % 37 + 1) for i in range(500)] + [("total", 999)]
    df = spark.createDataFrame(rows, "g string, n long")
    got = over_count_histogram(df.where("g != 'total'"), "n", rank_col="r", total_col="t")
    want = df.where("g != 'total'").select(
        "g", "n", F.rank().over(Window.orderBy(F.desc("n"))).alias("r"),
        F.sum("n").over(Window.partitionBy()).alias("t"))
    assert sorted(map(tuple, got.select("g", "n", "r", "t").collect())) == sorted(
        map(tuple, want.collect()))
    marked = over_count_histogram(df, "n", marker=F.col("g") == "total", marker_col="m")
    assert {r.m for r in marked.collect()} == {999}
