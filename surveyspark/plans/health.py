"""Health survey: fixed-width lines -> raw table -> staged view -> outcomes fact.

The raw table keeps every delivered line (empty, short and repeated ones
too) with its ``line_no`` key and the 17 layout fields cut at ingest. Only
``state_code`` and ``interview_year`` are trimmed, of spaces only. The fact
drops don't-know and refused general health and adds a risk segment.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.codes import bucket_codes
from surveyspark.functions.text import trim_columns
from surveyspark.operators.filters import exclude_codes, known_segments
from surveyspark.sources.fixed_width import cut_fields, read_fixed_width_text, read_layout
from surveyspark.sources.tables import (materialize_table, materialize_view, new_run_dir,
                                        read_table, warehouse_dir)
from surveyspark.sources.versions import replace_table

log = logging.getLogger(__name__)

KEY = "line_no"

# Copies of one line that a single row expands to when lines are numbered.
COPIES_PER_TASK = 100_000

# Fields trimmed of outer spaces at ingest.
TRIMMED_AT_INGEST = ("state_code", "interview_year")

# Column order of the staged health view.
STAGED_COLUMNS = (
    "state_code", "interview_year", "sex", "age_group", "education", "income",
    "general_health", "physical_health_days", "mental_health_days", "exercise",
    "smoking_status", "bmi_category", "bmi", "diabetes", "heart_disease", "asthma", "race",
)

# Column order of the health outcomes fact (before the derived segment).
FACT_COLUMNS = (
    "state_code", "interview_year", "sex", "age_group", "education", "income",
    "general_health", "physical_health_days", "mental_health_days", "bmi_category", "bmi",
    "diabetes", "heart_disease", "asthma", "race", "exercise", "smoking_status",
)

# General-health answers removed from the fact: don't know and refused.
EXCLUDED_GENERAL_HEALTH = ("7", "9")

# General-health codes per risk segment; anything else (blank, empty) is unknown.
RISK_SEGMENTS = ((("1", "2"), "low_risk"), (("3",), "medium_risk"), (("4", "5"), "high_risk"))
UNKNOWN_SEGMENT = "unknown"
SEGMENT = "health_risk_segment"


def ingest_lines(lines: DataFrame, layout: DataFrame, line_col: str = "line",
                 keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Cut the layout's ingest fields out of each line and trim state and year.

    A narrow projection: no shuffle, one output row per input line.
    """
    fields = read_layout(layout)
    cut = cut_fields(lines, fields, line_col=line_col, keep=keep)
    return trim_columns(cut, TRIMMED_AT_INGEST)


def stage_health(raw: DataFrame, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """The staged view: the same rows and values, columns reordered."""
    return raw.select(*keep, *STAGED_COLUMNS)


def risk_segment(general_health: str = "general_health"):
    """Risk segment from the exact general-health code."""
    return bucket_codes(general_health, RISK_SEGMENTS, UNKNOWN_SEGMENT)


def health_outcomes(staged: DataFrame, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """The fact: drop NULL, '7' and '9' general health; add ``health_risk_segment``.

    Blank and empty general health stay and become ``unknown``.
    """
    kept = exclude_codes(staged, "general_health", EXCLUDED_GENERAL_HEALTH)
    return kept.select(*keep, *FACT_COLUMNS, risk_segment().alias(SEGMENT))


def known_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with a known risk segment."""
    return known_segments(fact, SEGMENT, UNKNOWN_SEGMENT)


# ----------------------------------------------------------------- table jobs

def health_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_records")


def health_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_layout")


def raw_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw health rows computed from the delivered lines (not stored)."""
    return ingest_lines(health_lines(spark, data_dir), health_layout(spark, data_dir))


def health_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcomes fact computed inline from the lines (one narrow plan)."""
    return health_outcomes(stage_health(raw_health(spark, data_dir)))


def number_copies(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Ingested rows keyed by ``(line_sha256, copy_no)``, for lines without numbers.

    Equal lines give equal rows, so they are counted and written out again
    with the numbers 1 to n. The counts are combined before the shuffle, and a
    line repeated very often (such as the empty one) is written out by many
    tasks.
    """
    hashed = lines.withColumn("line_sha256", F.sha2("line", 256))
    rows = ingest_lines(hashed, layout, keep=("line_sha256",))
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    block = F.lit(COPIES_PER_TASK).cast("long")
    blocks = counted.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"),
                                                              F.col("copies"), block)))
    numbers = F.sequence("first", F.least("copies", F.col("first") + block - 1))
    fields = [c for c in rows.columns if c != "line_sha256"]
    return blocks.repartition("line_sha256", "first").select(
        "line_sha256", F.explode(numbers).alias("copy_no"), *fields)


def with_line_numbers(raw: DataFrame) -> DataFrame:
    """Give rows keyed by text the numeric ``line_no`` that the model jobs use."""
    return raw.withColumn(KEY, F.xxhash64("line_sha256", "copy_no"))


def ingest_health(spark: SparkSession, path: str, layout: DataFrame, target: str,
                  fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Parse delivered fixed-width text files into the raw table at ``target`` (overwritten).

    The row key depends on the lines alone, not on how they are spread over files.
    """
    rows = number_copies(read_fixed_width_text(spark, path), layout)
    stored = materialize_table(rows, target, fmt=fmt, options=options)
    log.info("raw health rows: %s", stored.count())
    return stored


def ingest_health_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered line into the raw health table, replacing it in full.

    The row count is read back from the written table (Parquet footers), so
    the lines are scanned once.
    """
    raw = ingest_lines(health_lines(spark, data_dir), health_layout(spark, data_dir))
    stored = replace_table(raw, warehouse_dir(spark), "raw_health")
    log.info("raw health rows: %s", stored.count())
    return stored


def stage_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged health view ``stg_health`` over the raw rows."""
    return materialize_view(stage_health(raw_health(spark, data_dir)), "stg_health")


def health_outcomes_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the health outcomes fact, rebuilt in full."""
    run = new_run_dir(spark, "fact_health")
    return materialize_table(health_fact(spark, data_dir), run, "fact_health_outcomes")
