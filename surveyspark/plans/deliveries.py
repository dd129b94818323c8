"""Delivery and line-quality jobs over the raw health lines.

These look at the delivered lines themselves: field profiles, malformed
lines, records delivered more than once, late deliveries and per-file
summaries. Line texts are compared through a SHA-256 fingerprint, so a
shuffle carries 32 bytes per line instead of the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.metrics import rounded_percentage, utc_date
from surveyspark.functions.text import is_ascii_digits, slice_field, trim_spaces
from surveyspark.operators.aggregates import count_where
from surveyspark.plans import health
from surveyspark.sources.fixed_width import LayoutField, cut_fields_long, read_layout
from surveyspark.sources.tables import new_run_dir

# A complete health record has this many characters.
RECORD_LENGTH = 2086

# Line problems, in reporting order.
LINE_PROBLEMS = ("empty", "short", "carriage_return", "tab", "non_ascii")

# Interview-date parts of the record layout.
DATE_FIELDS = ("interview_year", "interview_month", "interview_day")


def line_fingerprint(line: Column | str = "line") -> Column:
    """SHA-256 of the exact line text (case, spaces and carriage returns matter)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.sha2(c, 256)


def _field(fields: list[LayoutField], name: str) -> LayoutField:
    for f in fields:
        if f.name == name:
            return f
    raise KeyError(f"layout has no field {name!r}")


def interview_date(fields: list[LayoutField], line: str = "line") -> Column:
    """Interview date from the raw year, month and day fields; NULL unless all are
    ASCII digits forming a real calendar date."""
    y, m, d = (slice_field(line, _field(fields, n).start, _field(fields, n).width)
               for n in DATE_FIELDS)
    digits = is_ascii_digits(y) & is_ascii_digits(m) & is_ascii_digits(d)
    return F.when(digits, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def line_problems(line: str = "line") -> Column:
    """Comma-joined problem names of a line, in :data:`LINE_PROBLEMS` order; '' if clean."""
    c = F.col(line)
    n = F.length(c)
    checks = [
        F.when(n == 0, F.lit("empty")),
        F.when((n >= 1) & (n < RECORD_LENGTH), F.lit("short")),
        F.when(F.instr(c, "\r") > 0, F.lit("carriage_return")),
        F.when(F.instr(c, "\t") > 0, F.lit("tab")),
        F.when(c.rlike("[^\\x00-\\x7F]"), F.lit("non_ascii")),
    ]
    return F.concat_ws(",", *checks)


def cut_layout_fields(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Every layout field cut from every line as ``(line_no, field_name, value)``."""
    return cut_fields_long(lines, read_layout(layout), key=health.KEY)


def health_field_profile(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Per ingested field: empty, blank, digit-only and other values, and distinct values.

    Values are first counted per (field, value) -- a small table, since codes
    have few values -- and then summarised per field.
    """
    long = raw.unpivot([health.KEY], fields, "field_name", "value")
    per_value = long.groupBy("field_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    empty, blank, digits = v == "", v.rlike(r"\A +\z"), is_ascii_digits(v)
    out = per_value.groupBy("field_name").agg(
        F.sum(n).cast("long").alias("n_rows"),
        count_where(empty, n).alias("n_empty"),
        count_where(blank, n).alias("n_blank"),
        count_where(digits, n).alias("n_digits"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"))
    return out.select("field_name", "n_rows", "n_empty", "n_blank", "n_digits",
                      (F.col("n_rows") - F.col("n_empty") - F.col("n_blank") - F.col("n_digits"))
                      .alias("n_other"), "n_distinct")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its character count and problem list ('' when clean)."""
    return lines.select(health.KEY, "source_file", F.length("line").cast("int").alias("n_chars"),
                        line_problems().alias("problems"), "line", "received_at")


def quarantine_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write malformed lines to ``root/kind=quarantine``, clean ones to ``root/kind=clean``.

    One pass and one write, partitioned by kind; both keep the line and its
    delivery time unchanged. Returns the malformed lines without their text.
    """
    kind = F.when(F.col("problems") == "", "clean").otherwise("quarantine")
    classify_lines(lines).withColumn("kind", kind).write.partitionBy("kind").mode(
        "overwrite").parquet(root)
    return (lines.sparkSession.read.parquet(root).where("kind = 'quarantine'")
            .drop("line", "received_at", "kind"))


def duplicate_health_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts delivered under two or more line numbers."""
    g = lines.where(F.col("line") != "").groupBy(line_fingerprint().alias("fp")).agg(
        F.min(health.KEY).alias("first_line_no"),
        F.max(health.KEY).alias("last_line_no"),
        F.count(F.lit(1)).cast("long").alias("n_copies"),
        F.count_distinct("source_file").cast("long").alias("n_files"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return g.where(F.col("n_copies") >= 2).drop("fp")


def late_deliveries_by_state(lines: DataFrame, layout: DataFrame,
                             max_lag_days: int = 90) -> DataFrame:
    """Per state: lines, undated lines, lines delivered more than ``max_lag_days`` late."""
    fields = read_layout(layout)
    st = _field(fields, "state_code")
    dated = lines.select(trim_spaces(slice_field("line", st.start, st.width)).alias("state_code"),
                         F.datediff(utc_date("received_at"), interview_date(fields))
                         .alias("lag_days"))
    g = dated.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        count_where(F.col("lag_days").isNull()).alias("n_undated"),
        count_where(F.col("lag_days") > max_lag_days).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days_seen"))
    return g.select("state_code", "n_lines", "n_undated", "n_late",
                    rounded_percentage("n_late", F.col("n_lines") - F.col("n_undated"))
                    .alias("late_pct"), "max_lag_days_seen")


def delivery_file_summary(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per delivered file: time, lines, distinct lines, interview date range."""
    fields = read_layout(layout)
    rows = lines.select("source_file", "received_at", line_fingerprint().alias("fp"),
                        interview_date(fields).alias("d"))
    return rows.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_distinct("fp").cast("long").alias("n_distinct_lines"),
        F.min("d").alias("min_interview_date"),
        F.max("d").alias("max_interview_date"))


def state_year_counts(raw: DataFrame) -> DataFrame:
    """Per ingested (state, year): raw lines, fact rows and high-risk fact rows."""
    gh = F.col("general_health")
    kept = gh.isNotNull() & ~gh.isin(list(health.EXCLUDED_GENERAL_HEALTH))
    return raw.groupBy("state_code", "interview_year").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        count_where(kept).alias("n_fact_rows"),
        count_where(kept & (health.risk_segment() == "high_risk")).alias("n_high_risk"))


# ---------------------------------------------------------------- table jobs

def cut_layout_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_layout_fields(health.health_lines(spark, data_dir),
                             health.health_layout(spark, data_dir))


def health_field_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = health.raw_health(spark, data_dir)
    return health_field_profile(raw, [c for c in raw.columns if c != health.KEY])


def malformed_health_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_lines(health.health_lines(spark, data_dir),
                            new_run_dir(spark, "line_quarantine"))


def duplicate_health_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_health_lines(health.health_lines(spark, data_dir))


def late_deliveries_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_deliveries_by_state(health.health_lines(spark, data_dir),
                                    health.health_layout(spark, data_dir))


def delivery_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_file_summary(health.health_lines(spark, data_dir),
                                 health.health_layout(spark, data_dir))


def state_year_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_year_counts(health.raw_health(spark, data_dir))


def state_month_coverage(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Lines and fact-eligible lines per (trimmed state, raw interview month).

    Shows seasonal gaps in a state's coverage before the yearly reports; the
    month is the layout's raw two-character field, so malformed months show up
    as values of their own.
    """
    fields = read_layout(layout)
    st, mo, gh = (_field(fields, n) for n in ("state_code", "interview_month", "general_health"))
    g = slice_field("line", gh.start, gh.width)
    kept = ~g.isin(list(health.EXCLUDED_GENERAL_HEALTH))
    rows = lines.select(trim_spaces(slice_field("line", st.start, st.width)).alias("state_code"),
                        slice_field("line", mo.start, mo.width).alias("interview_month"),
                        kept.alias("kept"))
    return rows.groupBy("state_code", "interview_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        count_where(F.col("kept")).alias("n_fact_rows"))


def state_month_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_month_coverage(health.health_lines(spark, data_dir),
                                health.health_layout(spark, data_dir))


def late_delivery_trend(lines: DataFrame, layout: DataFrame, max_lag_days: int = 90,
                        window: str = "7 days") -> DataFrame:
    """Lines and late lines per weekly delivery window and state, with the late share.

    Windows are 7-day tumbling windows of the delivery time aligned to
    1970-01-01 UTC, as in the streaming intake; undated lines are never late.
    """
    fields = read_layout(layout)
    st = _field(fields, "state_code")
    lag = F.datediff(utc_date("received_at"), interview_date(fields))
    rows = lines.select(F.window("received_at", window).alias("w"),
                        trim_spaces(slice_field("line", st.start, st.width)).alias("state_code"),
                        F.coalesce(lag > max_lag_days, F.lit(False)).alias("late"))
    g = rows.groupBy("w", "state_code").agg(F.count(F.lit(1)).cast("long").alias("n_lines"),
                                            count_where(F.col("late")).alias("n_late"))
    return g.select(F.col("w.start").alias("window_start"), "state_code", "n_lines", "n_late",
                    rounded_percentage("n_late", "n_lines").alias("late_pct"))


def late_delivery_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_trend(health.health_lines(spark, data_dir),
                               health.health_layout(spark, data_dir))


def risk_by_delivery_lag(lines: DataFrame, layout: DataFrame, on_time_days: int = 90,
                         late_days: int = 180) -> DataFrame:
    """High-risk share of known-segment fact rows per delivery-lag bucket.

    Buckets: ``undated`` (no valid interview date), ``on_time`` (lag at most
    ``on_time_days``), ``late`` (up to ``late_days``) and ``very_late``
    (beyond). Shows whether late deliveries differ in outcomes. One pass over
    the lines: the fact columns and the interview date are cut together.
    """
    fields = read_layout(layout)
    keep = (health.KEY, "received_at", "line")
    fact = health.health_outcomes(health.stage_health(health.ingest_lines(lines, layout, keep=keep),
                                                      keep=keep), keep=keep)
    lag = F.datediff(utc_date("received_at"), interview_date(fields))
    bucket = (F.when(lag.isNull(), "undated").when(lag <= on_time_days, "on_time")
              .when(lag <= late_days, "late").otherwise("very_late"))
    g = health.known_rows(fact).groupBy(bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("total_respondents"),
        count_where(F.col(health.SEGMENT) == "high_risk").alias("high_risk_count"))
    return g.select("lag_bucket", "total_respondents", "high_risk_count",
                    rounded_percentage("high_risk_count", "total_respondents")
                    .alias("high_risk_pct"))


def risk_by_delivery_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_by_delivery_lag(health.health_lines(spark, data_dir),
                                health.health_layout(spark, data_dir))
