"""Reports on the health outcomes fact.

Every report aggregates respondents first (map-side combined, one shuffle on
the group keys) and applies windows only to the aggregated rows, whose count
is bounded by the number of distinct code combinations, not by respondents.
Percentages are exact: integer hundredths of the exact ratio, rounded half
away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.metrics import (hundredths_to_double, percent_hundredths,
                                           round_metric, rounded_percentage)
from surveyspark.operators.aggregates import (count_where, group_counts, mean_of_shares,
                                              share_of_group)
from surveyspark.operators.filters import keep_codes, suppress_small_groups
from surveyspark.operators.windows import (change_from_previous, percentile_within,
                                           previous_value, rank_by, row_number_within,
                                           share_within, tile_within, value_at)
from surveyspark.plans.health import SEGMENT, health_fact, known_rows

HIGH = "high_risk"
LOW = "low_risk"

# Incomes of the lowest-income cohorts, as two-character codes.
LOWEST_INCOMES = ("01", "02")

# The highest income code, the baseline of the income gradient.
TOP_INCOME = "11"

# Age groups of respondents who gave their age.
KNOWN_AGES = tuple(f"{k:02}" for k in range(1, 14))

# A body-mass index is four ASCII digits holding BMI x 100.
BMI_PATTERN = r"\A[0-9]{4}\z"


def _is(col: str, value: str):
    return F.col(col) == value


# ------------------------------------------------------------ income reports

def risk_by_income(fact: DataFrame) -> DataFrame:
    """Risk segments within each income: size, mean education-cell share, size rank.

    ``avg_pct_within_income`` is the plain mean of the rounded percentages of
    the (segment, income, education) cells within the income; it is not the
    segment's share of the income and rows need not add up to 100.
    """
    cells = group_counts(known_rows(fact), [SEGMENT, "income", "education"], "cell")
    cells = (cells.withColumn("income_total", share_within("cell", ["income"]))
                  .withColumn("cell_pct_h", percent_hundredths("cell", "income_total")))
    seg = mean_of_shares(cells, ["income", SEGMENT], "cell_pct_h", "avg_pct_within_income",
                         extra=[F.sum("cell").cast("long").alias("total_respondents")])
    out = seg.select(
        "income", SEGMENT, "total_respondents", "avg_pct_within_income",
        row_number_within(["income"], [F.desc("total_respondents"), F.asc(SEGMENT)])
        .alias("rank_within_income_group"))
    return out.orderBy("income", "rank_within_income_group")


def risk_share_within_income(fact: DataFrame) -> DataFrame:
    """True share of each segment within its income group."""
    n = group_counts(known_rows(fact), ["income", SEGMENT], "n")
    return share_of_group(n, ["income"], "n", "income_total", "share_pct").select(
        "income", SEGMENT, "n", "income_total", "share_pct")


def cohort_behavior(fact: DataFrame, incomes: Sequence[str] | None = LOWEST_INCOMES,
                    tiles: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Exercise and smoking rates per (income, segment) cohort, ranked within segment.

    ``incomes`` are matched as exact, untrimmed strings (``None`` keeps all).
    Percentiles use rank with gaps: exercise ascending, smoking descending.
    ``size_quartile`` splits each segment into ``tiles`` tiles by cohort size,
    largest first, ties by income. ``by`` adds grouping keys (such as the
    state) that also partition every window.
    """
    known = known_rows(fact)
    if incomes is not None:
        known = keep_codes(known, "income", incomes)
    keys = [*by, "income", SEGMENT]
    within = [*by, SEGMENT]
    g = known.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("total_in_cohort"),
        count_where(_is("exercise", "1")).alias("ex"),
        count_where(_is("smoking_status", "1")).alias("sm"))
    g = g.select(*keys, "total_in_cohort",
                 percent_hundredths("ex", "total_in_cohort").alias("ex_h"),
                 percent_hundredths("sm", "total_in_cohort").alias("sm_h"))
    out = g.select(
        *keys, "total_in_cohort",
        hundredths_to_double("ex_h").alias("exercise_rate"),
        hundredths_to_double("sm_h").alias("smoking_rate"),
        percentile_within(within, [F.asc("ex_h")]).alias("exercise_percentile"),
        percentile_within(within, [F.desc("sm_h")]).alias("smoking_percentile"),
        tile_within(within, [F.desc("total_in_cohort"), F.asc("income")], tiles)
        .alias("size_quartile"))
    return out.orderBy(*by, SEGMENT, F.desc("total_in_cohort"), "income")


def cohort_behavior_by_state(fact: DataFrame) -> DataFrame:
    """The all-incomes cohort report within each state, to see the gradient per state."""
    return cohort_behavior(fact, incomes=None, tiles=4, by=("state_code",))


def cohort_behavior_by_sex(fact: DataFrame) -> DataFrame:
    """The all-incomes cohort report within each sex code (exact strings, blanks included)."""
    return cohort_behavior(fact, incomes=None, tiles=4, by=("sex",))


def cohort_behavior_all_incomes(fact: DataFrame) -> DataFrame:
    """The cohort report over every income code present, in size quartiles."""
    return cohort_behavior(fact, incomes=None, tiles=4)


def income_risk_gradient(fact: DataFrame, top_income: str = TOP_INCOME) -> DataFrame:
    """High-risk percentage per income and its ratio to the top income's share."""
    g = known_rows(fact).groupBy("income").agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(_is(SEGMENT, HIGH)).alias("high_risk_count"))
    top_hr = value_at(F.when(_is("income", top_income), F.col("high_risk_count")))
    top_n = value_at(F.when(_is("income", top_income), F.col("total_respondents")))
    ratio = F.when(top_hr > 0, (F.col("high_risk_count").cast("double") * top_n)
                   / (F.col("total_respondents").cast("double") * top_hr))
    return g.select("income", "total_respondents", "high_risk_count",
                    rounded_percentage("high_risk_count", "total_respondents")
                    .alias("high_risk_pct"),
                    ratio.alias("ratio_to_top_income"))


# ------------------------------------------------------------- state reports

def state_health_ranking(fact: DataFrame, threshold: int = 100,
                         by: Sequence[str] = ()) -> DataFrame:
    """Per state: risk, exercise and smoking percentages, ranks and the lag by state code.

    Small states are suppressed before the windows, so ranks and lags skip them.
    ``by`` adds grouping keys (such as the interview year) that partition the
    ranks and lags.
    """
    keys = [*by, "state_code"]
    g = known_rows(fact).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(_is(SEGMENT, HIGH)).alias("hr"),
        count_where(_is("exercise", "1")).alias("ex"),
        count_where(_is("smoking_status", "1")).alias("sm"))
    g = suppress_small_groups(g, "total_respondents", threshold)
    g = g.select(*keys, "total_respondents",
                 percent_hundredths("hr", "total_respondents").alias("hr_h"),
                 percent_hundredths("ex", "total_respondents").alias("ex_h"),
                 percent_hundredths("sm", "total_respondents").alias("sm_h"))
    prev = previous_value("hr_h", [F.asc("state_code")], by)
    out = g.select(
        *keys, "total_respondents",
        hundredths_to_double("hr_h").alias("high_risk_pct"),
        hundredths_to_double("ex_h").alias("exercise_pct"),
        hundredths_to_double("sm_h").alias("smoker_pct"),
        rank_by([F.desc("hr_h")], by).alias("high_risk_rank"),
        rank_by([F.desc("ex_h")], by).alias("exercise_rank"),
        hundredths_to_double(prev).alias("prev_state_high_risk_pct"),
        hundredths_to_double(change_from_previous("hr_h", [F.asc("state_code")], by))
        .alias("diff_from_prev_state"))
    return out.orderBy(*by, "high_risk_rank", "state_code")


def age_adjusted_state_risk(fact: DataFrame, threshold: int = 100) -> DataFrame:
    """High-risk percentage per state, as found and as if all states had the same ages.

    The adjusted figure weights a state's share in each age group by that
    group's share of all respondents with a known age, over the groups the
    state has. Small states are left out after the weights are taken.
    """
    cells = (known_rows(fact).where(F.col("age_group").isin(*KNOWN_AGES))
             .groupBy("state_code", "age_group").agg(F.count(F.lit(1)).alias("n"),
                                                     count_where(_is(SEGMENT, HIGH)).alias("hr"))
             .withColumn("weight", share_within("n", ["age_group"]).cast("double")))
    g = cells.groupBy("state_code").agg(
        F.sum("n").alias("total_respondents"), F.sum("hr").alias("hr"),
        (100 * F.sum(F.col("weight") * F.col("hr") / F.col("n")) / F.sum("weight")).alias("mean"))
    # The mean has rounding errors far below the ninth decimal, which could turn an exact half.
    g = suppress_small_groups(g, "total_respondents", threshold).select(
        "state_code", "total_respondents",
        rounded_percentage("hr", "total_respondents").alias("crude_pct"),
        round_metric(round_metric("mean", 9)).alias("adjusted_pct"))
    return g.select("*", rank_by([F.desc("crude_pct")]).alias("crude_rank"),
                    rank_by([F.desc("adjusted_pct")]).alias("adjusted_rank"))


def state_trend_by_interview_year(fact: DataFrame, threshold: int = 100) -> DataFrame:
    """The state ranking computed separately within each interview year."""
    return state_health_ranking(fact, threshold, by=("interview_year",))


def state_extremes(ranking: DataFrame, k: int = 5) -> DataFrame:
    """States ranked within the top and bottom ``k`` high-risk percentages, ties kept."""
    base = ranking.select("state_code", "high_risk_pct", "total_respondents")
    sides = []
    for side, order in (("highest", F.desc("high_risk_pct")), ("lowest", F.asc("high_risk_pct"))):
        ranked = base.withColumn("position", rank_by([order]))
        sides.append(ranked.where(F.col("position") <= k).select(
            F.lit(side).alias("side"), "state_code", "position", "high_risk_pct",
            "total_respondents"))
    return sides[0].unionByName(sides[1])


def state_segment_shares(fact: DataFrame) -> DataFrame:
    """Per state, each segment (unknown included) and its share of the state's rows."""
    n = group_counts(fact, ["state_code", SEGMENT], "n")
    return share_of_group(n, ["state_code"], "n", "state_total", "share_pct").select(
        "state_code", SEGMENT, "n", "state_total", "share_pct")


def approx_bmi_quantiles_by_state(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of BMI per state (known segments).

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so a large state costs no more than a small one.
    """
    rows = known_rows(fact).where(F.col("bmi").rlike(BMI_PATTERN))
    q = rows.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_with_bmi"),
        F.percentile_approx(F.col("bmi").cast("double") / F.lit(100.0),
                            [0.5, 0.9], accuracy).alias("q"))
    return q.select("state_code", "n_with_bmi", F.col("q")[0].alias("bmi_p50"),
                    F.col("q")[1].alias("bmi_p90"))


# ----------------------------------------------------------- segment reports

def health_cell_counts(fact: DataFrame) -> DataFrame:
    """Known respondents per fine cohort cell of seven exact codes."""
    keys = ["state_code", "income", "exercise", "smoking_status", "bmi_category", SEGMENT,
            "general_health"]
    return group_counts(known_rows(fact), keys, "cohort_size").withColumn(
        "cohort_size", F.col("cohort_size").cast("long"))


def risk_by_age_sex(fact: DataFrame) -> DataFrame:
    """High-risk percentage per (age group, sex), ranked highest first."""
    g = known_rows(fact).groupBy("age_group", "sex").agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(_is(SEGMENT, HIGH)).alias("hr"))
    g = g.withColumn("hr_h", percent_hundredths("hr", "total_respondents"))
    return g.select("age_group", "sex", "total_respondents",
                    hundredths_to_double("hr_h").alias("high_risk_pct"),
                    rank_by([F.desc("hr_h")]).alias("high_risk_rank"))


def risk_by_bmi_category(fact: DataFrame) -> DataFrame:
    """High-risk and exercise percentages per BMI category (blank and empty included)."""
    g = known_rows(fact).groupBy("bmi_category").agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(_is(SEGMENT, HIGH)).alias("hr"),
        count_where(_is("exercise", "1")).alias("ex"))
    return g.select("bmi_category", "total_respondents",
                    rounded_percentage("hr", "total_respondents").alias("high_risk_pct"),
                    rounded_percentage("ex", "total_respondents").alias("exercise_pct"))


def chronic_conditions_by(fact: DataFrame, group: str) -> DataFrame:
    """Share reporting heart disease, asthma and diabetes ('1') per value of ``group``."""
    g = fact.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(_is("heart_disease", "1")).alias("hd"),
        count_where(_is("asthma", "1")).alias("as"),
        count_where(_is("diabetes", "1")).alias("db"))
    return g.select(group, "total_respondents",
                    rounded_percentage("hd", "total_respondents").alias("heart_disease_pct"),
                    rounded_percentage("as", "total_respondents").alias("asthma_pct"),
                    rounded_percentage("db", "total_respondents").alias("diabetes_pct"))


def segment_behavior_gap(fact: DataFrame) -> DataFrame:
    """Exercise and smoking rates per known segment, with the gap to low risk."""
    g = known_rows(fact).groupBy(SEGMENT).agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(_is("exercise", "1")).alias("ex"),
        count_where(_is("smoking_status", "1")).alias("sm"))
    g = g.select(SEGMENT, "total_respondents",
                 percent_hundredths("ex", "total_respondents").alias("ex_h"),
                 percent_hundredths("sm", "total_respondents").alias("sm_h"))
    low_ex = value_at(F.when(_is(SEGMENT, LOW), F.col("ex_h")))
    low_sm = value_at(F.when(_is(SEGMENT, LOW), F.col("sm_h")))
    return g.select(SEGMENT, "total_respondents",
                    hundredths_to_double("ex_h").alias("exercise_rate"),
                    hundredths_to_double("sm_h").alias("smoking_rate"),
                    hundredths_to_double(F.col("ex_h") - low_ex).alias("exercise_gap"),
                    hundredths_to_double(F.col("sm_h") - low_sm).alias("smoking_gap"))


# -------------------------------------------------------------- table jobs

def risk_by_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_by_income(health_fact(spark, data_dir))


def age_adjusted_state_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_adjusted_state_risk(health_fact(spark, data_dir))


def risk_share_within_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_share_within_income(health_fact(spark, data_dir))


def cohort_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_behavior(health_fact(spark, data_dir))


def cohort_behavior_all_incomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_behavior_all_incomes(health_fact(spark, data_dir))


def cohort_behavior_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_behavior_by_state(health_fact(spark, data_dir))


def cohort_behavior_by_sex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_behavior_by_sex(health_fact(spark, data_dir))


def income_risk_gradient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_risk_gradient(health_fact(spark, data_dir))


def state_health_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_health_ranking(health_fact(spark, data_dir))


def state_trend_by_interview_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_trend_by_interview_year(health_fact(spark, data_dir))


def state_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_extremes(state_health_ranking(health_fact(spark, data_dir)))


def state_segment_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_segment_shares(health_fact(spark, data_dir))


def approx_bmi_quantiles_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_bmi_quantiles_by_state(health_fact(spark, data_dir))


def health_cell_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_cell_counts(health_fact(spark, data_dir))


def risk_by_age_sex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_by_age_sex(health_fact(spark, data_dir))


def risk_by_bmi_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_by_bmi_category(health_fact(spark, data_dir))


def chronic_conditions_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chronic_conditions_by(health_fact(spark, data_dir), SEGMENT)


def chronic_conditions_by_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chronic_conditions_by(known_rows(health_fact(spark, data_dir)), "income")


def segment_behavior_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_behavior_gap(health_fact(spark, data_dir))
