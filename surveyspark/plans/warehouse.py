"""Warehouse refresh, declared data tests and the end-to-end flagship run.

A refresh rebuilds every layer in dependency order: raw tables are written,
staged views are published over the stored raw tables, and fact tables are
written from the views. Each layer writes its own target and reads only the
layer before, so no layer overwrites a table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.operators.aggregates import stage_counts
from surveyspark.operators.quality import Check, run_checks
from surveyspark.plans import developer as dev
from surveyspark.plans import health
from surveyspark.plans.reports import state_health_ranking
from surveyspark.sources.tables import (checkpointed, materialize_table, materialize_view,
                                        new_run_dir, overwrite_table)

# The eleven declared checks: (model, column, check, accepted values).
SEGMENTS = ("low_risk", "medium_risk", "high_risk", "unknown")
EMPLOYMENT_CATEGORIES = ("full_time", "part_time", "freelance", "other")
DECLARED_CHECKS = (
    Check("staged_health", "state_code", "not_null"),
    Check("staged_health", "interview_year", "not_null"),
    Check("staged_developer", "response_id", "not_null"),
    Check("staged_developer", "response_id", "unique"),
    Check("health_outcomes", "state_code", "not_null"),
    Check("health_outcomes", "health_risk_segment", "not_null"),
    Check("health_outcomes", "health_risk_segment", "accepted_values", SEGMENTS),
    Check("survey_responses", "response_id", "not_null"),
    Check("survey_responses", "response_id", "unique"),
    Check("survey_responses", "employment_category", "not_null"),
    Check("survey_responses", "employment_category", "accepted_values", EMPLOYMENT_CATEGORIES),
)


def refresh_warehouse(spark: SparkSession, health_lines: DataFrame, layout: DataFrame,
                      developer_rows: DataFrame, root: str) -> DataFrame:
    """Rebuild raw tables, staged views and facts under ``root``; return row counts per layer."""
    raw_h = materialize_table(health.ingest_lines(health_lines, layout), f"{root}/raw_health")
    stg_h = materialize_view(health.stage_health(raw_h), "stg_health")
    fact_h = materialize_table(health.health_outcomes(stg_h), f"{root}/fact_health",
                               "fact_health_outcomes")
    raw_d = materialize_table(dev.ingest_developer_rows(developer_rows), f"{root}/raw_developer")
    stg_d = materialize_view(dev.stage_developer(raw_d), "stg_developer")
    fact_d = materialize_table(dev.survey_responses(stg_d), f"{root}/fact_developer",
                               "fact_survey_responses")
    return stage_counts([("raw_health", raw_h), ("staged_health", stg_h),
                         ("fact_health", fact_h), ("raw_developer", raw_d),
                         ("staged_developer", stg_d), ("fact_developer", fact_d)])


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_warehouse(spark, health.health_lines(spark, data_dir),
                             health.health_layout(spark, data_dir),
                             dev.developer_rows(spark, data_dir),
                             new_run_dir(spark, "warehouse"))


def run_data_tests(staged_health: DataFrame, staged_developer: DataFrame,
                   health_outcomes: DataFrame, survey_responses: DataFrame) -> DataFrame:
    """The eleven declared checks, one result row each."""
    models = {"staged_health": staged_health, "staged_developer": staged_developer,
              "health_outcomes": health_outcomes, "survey_responses": survey_responses}
    return run_checks(models, DECLARED_CHECKS)


def run_data_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg_h = health.stage_health(health.raw_health(spark, data_dir))
    stg_d = dev.stage_developer(dev.raw_developer(spark, data_dir))
    return run_data_tests(stg_h, stg_d, health.health_outcomes(stg_h), dev.survey_responses(stg_d))


def publish_tested_responses(staged: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Replace the responses fact at ``target`` by a tested one and return it.

    Staged rows without an id, and all rows of an id given more than once, go to
    ``quarantine`` unchanged with a ``reason``. The new fact must pass every
    declared check before it replaces the old; otherwise an error names the
    failed checks and the old fact stays.
    """
    with_id = staged.where("response_id is not null")
    repeated = with_id.groupBy("response_id").count().where("count > 1").select("response_id")
    failing = (staged.where("response_id is null").withColumn("reason", F.lit("not_null"))
               .unionByName(with_id.join(repeated, "response_id", "left_semi")
                            .withColumn("reason", F.lit("unique"))))
    overwrite_table(failing, quarantine)
    tested = checkpointed(dev.survey_responses(
        with_id.join(repeated, "response_id", "left_anti")))
    checks = [c for c in DECLARED_CHECKS if c.model == "survey_responses"]
    failed = run_checks({"survey_responses": tested}, checks).where("not passed").collect()
    if failed:
        raise ValueError(f"not published, failed checks: {failed}")
    return materialize_table(tested, target)


def publish_tested_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "published")
    staged = checkpointed(dev.stage_developer(dev.raw_developer(spark, data_dir)))
    return publish_tested_responses(staged, f"{root}/responses", f"{root}/quarantine")


def flagship_state_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines -> stored raw table -> staged view -> stored fact -> state ranking."""
    root = new_run_dir(spark, "flagship")
    raw = materialize_table(health.ingest_lines(health.health_lines(spark, data_dir),
                                                health.health_layout(spark, data_dir)),
                            f"{root}/raw_health")
    staged = materialize_view(health.stage_health(raw), "stg_health")
    fact = materialize_table(health.health_outcomes(staged), f"{root}/fact_health",
                             "fact_health_outcomes")
    return state_health_ranking(fact, threshold=100)
