"""How state percentages change as later deliveries arrive, from stored counts.

Counts by delivered file, month and state are kept in a table that only grows by
the files it lacks, so a new delivery is parsed once and old lines never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.functions.metrics import hundredths_to_double, percent_hundredths, utc_date
from surveyspark.operators.aggregates import count_where
from surveyspark.operators.filters import suppress_small_groups
from surveyspark.operators.windows import rank_by
from surveyspark.plans import health
from surveyspark.plans.reports import HIGH, SEGMENT, known_rows
from surveyspark.sources.tables import new_run_dir
from surveyspark.sources.versions import current_table, replace_table

STATE_COUNTS = "state_counts"


def add_deliveries(lines: DataFrame, layout: DataFrame, root: str) -> DataFrame:
    """Count the lines of files not counted before and return all stored counts.

    One row for each file, month of receipt and state, with the respondents of
    known segments and those at high risk; a file without any has one row with
    zero. Files count as whole deliveries: a file counted before is left out.
    """
    try:
        stored = current_table(lines.sparkSession, root, STATE_COUNTS)
    except FileNotFoundError:
        stored = None
    if stored is not None:
        lines = lines.join(stored.select("source_file").distinct(), "source_file", "left_anti")
    raw = health.ingest_lines(lines, layout, keep=("source_file", "received_at"))
    segments = health.health_outcomes(health.stage_health(raw, keep=("source_file", "received_at")),
                                      keep=("source_file", "received_at"))
    month = F.trunc(utc_date("received_at"), "month").alias("month")
    counts = known_rows(segments).groupBy("source_file", month, "state_code").agg(
        F.count("*").alias("respondents"), count_where(F.col(SEGMENT) == HIGH).alias("high_risk"))
    seen = lines.select("source_file").distinct()
    counts = seen.join(counts, "source_file", "left").na.fill(0, ["respondents", "high_risk"])
    return replace_table(counts if stored is None else stored.unionByName(counts), root,
                         STATE_COUNTS)


def state_rate_revisions(counts: DataFrame, threshold: int = 100) -> DataFrame:
    """Per month and state: the high-risk percentage so far, its rank and its later revision.

    States with at most ``threshold`` respondents by the end of a month are
    left out of it.
    """
    cells = (counts.where("respondents > 0").groupBy("month", "state_code")
             .agg(F.sum("respondents").alias("n"), F.sum("high_risk").alias("high")))
    months = [r.month for r in cells.select("month").distinct().orderBy("month").collect()]
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("month"))
    so_far = (cells.withColumn("as_of_month", F.explode(later)).groupBy("as_of_month", "state_code")
              .agg(F.sum("n").alias("total_respondents"), F.sum("high").alias("high")))
    rates = so_far.withColumn("pct", percent_hundredths("high", "total_respondents"))
    last = Window.partitionBy("state_code").orderBy(F.desc("as_of_month"))
    final = F.first("pct").over(last)
    rates = suppress_small_groups(rates.withColumn("final", final), "total_respondents", threshold)
    return rates.select(
        "as_of_month", "state_code", "total_respondents",
        hundredths_to_double("pct").alias("high_risk_pct"),
        rank_by([F.desc("pct")], ["as_of_month"]).alias("high_risk_rank"),
        hundredths_to_double("final").alias("final_pct"),
        hundredths_to_double(F.col("final") - F.col("pct")).alias("revision"))


def state_rate_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_rate_revisions(add_deliveries(
        health.health_lines(spark, data_dir), health.health_layout(spark, data_dir),
        new_run_dir(spark, "state_rate_revisions")))
