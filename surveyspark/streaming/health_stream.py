"""Streaming health ingest, running state counts and weekly intake windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyspark.functions.metrics import utc_date
from surveyspark.operators.aggregates import count_where
from surveyspark.plans import health
from surveyspark.plans.deliveries import interview_date
from surveyspark.sources.fixed_width import read_layout
from surveyspark.streaming.sources import run_available, snapshot_writer

# Lines delivered more than this many days after their interview are late.
LATE_AFTER_DAYS = 90

# Weekly delivery windows, aligned to 1970-01-01 00:00 UTC.
WEEK = "7 days"


def ingest_health_stream(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Raw health rows from a stream of delivered lines (same columns as the batch ingest)."""
    return health.ingest_lines(lines, layout)


def start_health_ingest(lines: DataFrame, layout: DataFrame, table_dir: str,
                        checkpoint: str) -> StreamingQuery:
    """Append raw rows to the Parquet table at ``table_dir`` with the exactly-once file sink."""
    raw = ingest_health_stream(lines, layout)
    return run_available(raw.writeStream.format("parquet").outputMode("append"), checkpoint,
                         table_dir)


def state_counts(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Running per-state counts of known-segment, high-risk, exercising and smoking rows."""
    fact = health.health_outcomes(health.stage_health(health.ingest_lines(lines, layout)))
    known = health.known_rows(fact)
    return known.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(F.col(health.SEGMENT) == "high_risk").alias("high_risk_count"),
        count_where(F.col("exercise") == "1").alias("exercised_count"),
        count_where(F.col("smoking_status") == "1").alias("smoker_count"))


def start_state_counts(lines: DataFrame, layout: DataFrame, target: str,
                       checkpoint: str) -> StreamingQuery:
    """Keep the counts in checkpointed state; write the complete result every batch."""
    counts = state_counts(lines, layout)
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(target))
    return run_available(writer, checkpoint)


def weekly_intake(lines: DataFrame, layout: DataFrame,
                  late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines and late lines per 7-day delivery window.

    No watermark is set: a line is never dropped for arriving late, and the
    state holds one row per week that has seen a delivery.
    """
    fields = read_layout(layout)
    lag = F.datediff(utc_date("received_at"), interview_date(fields))
    flagged = lines.select("received_at", (F.coalesce(lag > late_after_days, F.lit(False)))
                           .alias("late"))
    g = flagged.groupBy(F.window("received_at", WEEK).alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        count_where(F.col("late")).alias("n_late"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_lines", "n_late")


def start_weekly_intake(lines: DataFrame, layout: DataFrame, target: str,
                        checkpoint: str) -> StreamingQuery:
    counts = weekly_intake(lines, layout)
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(target))
    return run_available(writer, checkpoint)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a file-sink table; its commit log makes the view exactly-once."""
    return spark.read.parquet(table_dir)
