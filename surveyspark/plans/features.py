"""Model inputs: training rows, numeric features, the split and the folds.

Codes are used as magnitudes, as the models were specified: state is a
number, the BMI feature is the category, and a non-answer day code such as
88 counts as 88 days. Rows with any code that does not read as a number are
dropped (complete cases only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.codes import (all_of_flag, binary_label, interaction_feature,
                                         sum_feature, threshold_flag, to_numeric)
from surveyspark.operators.aggregates import count_where
from surveyspark.operators.evaluation import classification_report, confusion_matrix
from surveyspark.operators.filters import (complete_cases, computed_once, drop_blank_codes,
                                           not_blank)
from surveyspark.operators.ordering import explanation_sample as top_sample
from surveyspark.operators.sampling import stratified_split as split_rows
from surveyspark.plans.health import KEY, SEGMENT, health_fact, known_rows
from surveyspark.sources.tables import checkpointed

LABEL = "is_high_risk"
SEED = 42
TEST_SIZE = 0.2

# Blank codes that disqualify a training row: field -> width of its all-space blank.
BLANK_WIDTHS = {
    "exercise": 1, "smoking_status": 1, "physical_health_days": 2, "mental_health_days": 2,
    "bmi_category": 1, "age_group": 2, "education": 1, "income": 2,
}

# The nine predictors: (feature, source code), in model order.
BASE_FEATURES = (
    ("exercise_num", "exercise"),
    ("smoking_num", "smoking_status"),
    ("physical_health_num", "physical_health_days"),
    ("mental_health_num", "mental_health_days"),
    ("bmi_num", "bmi_category"),
    ("age_num", "age_group"),
    ("education_num", "education"),
    ("income_num", "income"),
    ("state_num", "state_code"),
)
BASE_FEATURE_NAMES = tuple(f for f, _ in BASE_FEATURES)
CODE_COLUMNS = tuple(c for _, c in BASE_FEATURES)

# The six engineered features, in model order, after the nine predictors.
ENGINEERED_FEATURE_NAMES = ("bad_health_days_total", "healthy_behavior", "age_bmi_interaction",
                            "high_bmi", "senior", "low_income")
EXTENDED_FEATURE_NAMES = BASE_FEATURE_NAMES + ENGINEERED_FEATURE_NAMES

# Display names of the features, for importance and explanation reports.
DISPLAY_NAMES = {
    "exercise_num": "Exercise",
    "smoking_num": "Smoking Status",
    "physical_health_num": "Physical Health Days",
    "mental_health_num": "Mental Health Days",
    "bmi_num": "BMI Category",
    "age_num": "Age Group",
    "education_num": "Education",
    "income_num": "Income",
    "state_num": "State",
    "bad_health_days_total": "Bad Health Days Total",
    "healthy_behavior": "Healthy Behavior Score",
    "age_bmi_interaction": "Age x BMI Interaction",
    "high_bmi": "High BMI Flag",
    "senior": "Senior Flag",
    "low_income": "Low Income Flag",
}


def training_rows(fact: DataFrame) -> DataFrame:
    """Known-segment rows without blank predictor codes: key, nine codes and the label."""
    codes = computed_once(known_rows(fact).select(KEY, *CODE_COLUMNS, SEGMENT))
    rows = drop_blank_codes(codes, BLANK_WIDTHS)
    return rows.select(KEY, *CODE_COLUMNS, binary_label(SEGMENT, "high_risk").alias(LABEL))


def base_features(rows: DataFrame) -> DataFrame:
    """The nine codes as numbers; rows with any code that is not a number are dropped."""
    numeric = rows.select(KEY, *[to_numeric(c).alias(f) for f, c in BASE_FEATURES], LABEL)
    return complete_cases(numeric, BASE_FEATURE_NAMES)


def extended_features(base: DataFrame) -> DataFrame:
    """The nine features plus six engineered ones."""
    c = F.col
    return base.select(
        KEY, *BASE_FEATURE_NAMES,
        sum_feature("physical_health_num", "mental_health_num").alias("bad_health_days_total"),
        all_of_flag(c("exercise_num") == 1, c("smoking_num") == 2).alias("healthy_behavior"),
        interaction_feature("age_num", "bmi_num").alias("age_bmi_interaction"),
        threshold_flag("bmi_num", ">=", 3).alias("high_bmi"),
        threshold_flag("age_num", ">=", 7).alias("senior"),
        threshold_flag("income_num", "<=", 3).alias("low_income"),
        LABEL)


def split(features: DataFrame, k_folds: int | None = None,
          folds: dict[str, int] | None = None) -> DataFrame:
    """Features with ``is_test`` and, for training rows, the requested fold columns."""
    return split_rows(features, LABEL, KEY, TEST_SIZE, SEED, k_folds=k_folds, folds=folds)


def rule_predictions(base: DataFrame) -> DataFrame:
    """A fixed stand-in rule: many bad physical-health days, or inactive smokers."""
    c = F.col
    rule = (c("physical_health_num").between(14, 30)
            | ((c("exercise_num") == 2) & (c("smoking_num") <= 2)))
    return base.select(KEY, LABEL, F.when(rule, 1).otherwise(0).alias("prediction"))


def feature_summary(features: DataFrame, names: tuple[str, ...] = EXTENDED_FEATURE_NAMES
                    ) -> DataFrame:
    """Per feature: count, mean, population deviation, range, class means, distinct values."""
    long = features.select(LABEL, *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [LABEL], list(names), "feature", "value")
    v, y = F.col("value"), F.col(LABEL)
    return long.groupBy("feature").agg(
        F.count(v).cast("long").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std_pop"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(F.when(y == 1, v)).alias("mean_high_risk"),
        F.avg(F.when(y == 0, v)).alias("mean_not_high_risk"),
        F.count_distinct(v).cast("long").alias("n_distinct"))


def training_stage_counts(fact: DataFrame, split_rows_df: DataFrame) -> DataFrame:
    """Rows at each stage from the fact to the train and test sets.

    The first four stages come from one conditional aggregate over the fact,
    the last two from one over the split.
    """
    known = F.col(SEGMENT) != "unknown"
    training = known
    for col, width in BLANK_WIDTHS.items():
        training = training & not_blank(col, width)
    complete = training
    for _, code in BASE_FEATURES:
        complete = complete & to_numeric(code).isNotNull()
    head = fact.agg(F.count(F.lit(1)).cast("long").alias("fact"),
                    count_where(known).alias("known"),
                    count_where(training).alias("training_rows"),
                    count_where(complete).alias("complete_cases"))
    tail = split_rows_df.agg(count_where(~F.col("is_test")).alias("train"),
                             count_where(F.col("is_test")).alias("test"))
    order = ("fact", "known", "training_rows", "complete_cases")

    def stack(df, names, start):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("stage"), F.lit(start + i).cast("int").alias("stage_order"),
                     F.col(n).alias("n_rows")) for i, n in enumerate(names)])))

    return stack(head, order, 1).unionByName(stack(tail, ("train", "test"), 5))


# ---------------------------------------------------------------- table jobs

def training_rows_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(health_fact(spark, data_dir))


def base_features_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_features(training_rows_from(spark, data_dir))


def extended_features_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended_features(base_features_from(spark, data_dir))


def training_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows_from(spark, data_dir)


def base_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_features_from(spark, data_dir)


def extended_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended_features_from(spark, data_dir)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = checkpointed(base_features_from(spark, data_dir).select(KEY, LABEL))
    return split(keys).select(KEY, LABEL, "is_test")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = checkpointed(base_features_from(spark, data_dir).select(KEY, LABEL))
    folded = split(keys, k_folds=5)
    return folded.where(~F.col("is_test")).select(KEY, LABEL, "fold")


def feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_summary(extended_features_from(spark, data_dir))


def rule_confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(rule_predictions(base_features_from(spark, data_dir)))


def rule_classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(rule_predictions(base_features_from(spark, data_dir)))


def explanation_sample(split_features: DataFrame, n: int = 1000) -> DataFrame:
    """``n`` test rows in a seeded pseudo-random order (see :func:`top_sample`)."""
    test = split_features.where(F.col("is_test")).drop("is_test", "fold")
    return top_sample(test, KEY, n, SEED)


def explanation_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explanation_sample(split(checkpointed(extended_features_from(spark, data_dir))))


def training_stage_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = checkpointed(health_fact(spark, data_dir).select(
        KEY, SEGMENT, *sorted(set(CODE_COLUMNS) | set(BLANK_WIDTHS))))
    return training_stage_counts(fact, split(base_features(training_rows(fact))))
