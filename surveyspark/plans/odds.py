"""Adjusted odds ratios of high risk for habits, weight, age and income.

Respondents are counted by their factors and label first, so the model is fitted
on at most 64 counts, whatever the number of respondents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.plans.features import LABEL, extended_features_job

FACTORS = ("exercises", "smokes", "high_bmi", "senior", "low_income")
NORMAL_95 = 1.96  # standard errors on each side of a 95% interval
MAX_STEPS = 30


def fit_logistic(inputs: np.ndarray, positive: np.ndarray, total: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients and standard errors for counted rows.

    None where no finite, unique maximum exists: Newton steps then keep their
    size instead of shrinking to nothing.
    """
    if not len(inputs) or np.linalg.matrix_rank(inputs) < inputs.shape[1]:
        return None

    def likelihood(b: np.ndarray) -> float:
        odds = inputs @ b
        return float(positive @ odds - total @ np.logaddexp(0, odds))

    found = np.zeros(inputs.shape[1])
    for _ in range(MAX_STEPS):
        p = 1 / (1 + np.exp(-inputs @ found))
        information = (inputs * (total * p * (1 - p))[:, None]).T @ inputs
        try:
            step = np.linalg.solve(information, inputs.T @ (positive - total * p))
        except np.linalg.LinAlgError:
            return None
        if np.abs(step).max() < 1e-9:
            return found, np.sqrt(np.diag(np.linalg.inv(information)))
        while likelihood(found + step) < likelihood(found) and np.abs(step).max() > 1e-6:
            step = step / 2
        found = found + step
    return None


def high_risk_odds_ratios(features: DataFrame) -> DataFrame:
    """Odds ratio and 95% interval of the intercept and each factor; NULL without a fit."""
    factors = [(F.col("exercise_num") == 1).cast("int").alias("exercises"),
               (F.col("smoking_num") == 1).cast("int").alias("smokes"), *FACTORS[2:]]
    counts = (features.select(*factors, LABEL).groupBy(*FACTORS)
              .agg(F.sum(LABEL).alias("positive"), F.count("*").alias("total")).collect())
    table = np.array(counts, dtype=np.float64).reshape(-1, len(FACTORS) + 2)
    inputs = np.column_stack([np.ones(len(table)), table[:, :-2]])
    fitted = fit_logistic(inputs, table[:, -2], table[:, -1])
    rows = [(term, None, None, None) for term in ("intercept", *FACTORS)]
    if fitted is not None:
        rows = [(term, *(float(np.exp(b + z * error)) for z in (0, -NORMAL_95, NORMAL_95)))
                for (term, *_), b, error in zip(rows, *fitted)]
    return features.sparkSession.createDataFrame(
        rows, "term string, odds_ratio double, ci_low double, ci_high double")


def high_risk_odds_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_odds_ratios(extended_features_job(spark, data_dir))
