"""Developer survey: export rows -> raw table -> staged view -> responses fact, and reports.

The raw table is the cleaned export: four answers lose outer spaces, the
professional-years phrases become numbers, records equal in every column are
kept once, and header names are sanitised. Repeated ids with different
answers stay; the uniqueness checks report them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveyspark.functions.codes import categorize_text, recode
from surveyspark.functions.text import is_ascii_digits, trim_columns
from surveyspark.operators.aggregates import deduplicate, group_counts, share_of_group
from surveyspark.operators.filters import require_not_null, select_renamed
from surveyspark.operators.windows import over_count_histogram
from surveyspark.functions.metrics import rounded_percentage
from surveyspark.sources.survey_csv import (read_survey_csv, sanitize_columns,
                                            sanitized_columns)
from surveyspark.sources.tables import (materialize_table, materialize_view, new_run_dir,
                                        read_table, warehouse_dir)
from surveyspark.sources.versions import replace_table

log = logging.getLogger(__name__)

# Answers trimmed of outer spaces at ingest.
TRIMMED_ANSWERS = ("employment", "country", "ed_level", "dev_type")

# Professional-years phrases and the numbers that replace them.
YEARS_RECODE = {"Less than 1 year": "0", "More than 50 years": "51"}

# Staged developer view: (raw column, staged name), in view order.
STAGED_RENAMES = (
    ("response_id", "response_id"),
    ("country", "country"),
    ("age", "age"),
    ("ed_level", "education_level"),
    ("employment", "employment_status"),
    ("remote_work", "remote_work"),
    ("dev_type", "developer_type"),
    ("org_size", "org_size"),
    ("years_code", "years_coding"),
    ("years_code_pro", "years_coding_professional"),
    ("work_exp", "work_experience"),
    ("industry", "industry"),
    ("ic_or_pm", "individual_contributor_or_manager"),
    ("currency", "currency"),
    ("comp_total", "compensation_total"),
    ("converted_comp_yearly", "compensation_yearly_usd"),
    ("language_have_worked_with", "languages_used"),
    ("database_have_worked_with", "databases_used"),
    ("platform_have_worked_with", "platforms_used"),
    ("op_sys_personal_use", "os_personal"),
    ("op_sys_professional_use", "os_professional"),
    ("ai_select", "ai_usage"),
    ("ai_sent", "ai_sentiment"),
    ("ai_acc", "ai_accuracy"),
    ("ai_ben", "ai_benefit"),
    ("so_visit_freq", "so_visit_frequency"),
    ("so_account", "so_has_account"),
    ("so_comm", "so_community_member"),
    ("survey_length", "survey_length_rating"),
    ("survey_ease", "survey_ease_rating"),
)

# Columns of the survey responses fact, before the derived employment category.
FACT_COLUMNS = (
    "response_id", "country", "age", "education_level", "employment_status", "remote_work",
    "developer_type", "org_size", "years_coding", "years_coding_professional",
    "work_experience", "industry", "individual_contributor_or_manager",
    "compensation_yearly_usd", "currency", "languages_used", "databases_used", "os_personal",
    "os_professional", "ai_usage", "ai_sentiment", "ai_accuracy", "ai_benefit",
)

# Employment category: first case-sensitive substring that matches wins.
EMPLOYMENT_RULES = (("full-time", "full_time"), ("part-time", "part_time"),
                    ("freelance", "freelance"))
OTHER_EMPLOYMENT = "other"

# The export's "no answer" marker, which is text, not NULL.
NO_ANSWER = "NA"


def clean_developer_rows(rows: DataFrame) -> DataFrame:
    """Trim the four free-text answers and recode professional years (row by row)."""
    trimmed = trim_columns(rows, TRIMMED_ANSWERS)
    if "years_code_pro" not in trimmed.columns:
        return trimmed
    return trimmed.withColumn("years_code_pro", recode("years_code_pro", YEARS_RECODE))


def ingest_developer_rows(rows: DataFrame) -> DataFrame:
    """Clean, keep each distinct record once, and sanitise the column names.

    Name sanitising runs first so a header collision fails before any data is read.
    """
    sanitized_columns(rows.columns)
    return sanitize_columns(deduplicate(clean_developer_rows(rows)))


def stage_developer(raw: DataFrame) -> DataFrame:
    """The staged view: 30 columns under snake_case names, values unchanged."""
    return select_renamed(raw, STAGED_RENAMES)


def employment_category(col: str = "employment_status"):
    return categorize_text(col, EMPLOYMENT_RULES, OTHER_EMPLOYMENT)


def survey_responses(staged: DataFrame) -> DataFrame:
    """The fact: rows with an id, 23 columns and the employment category."""
    with_id = require_not_null(staged, ["response_id"])
    return with_id.select(*FACT_COLUMNS, employment_category().alias("employment_category"))


# ------------------------------------------------------------------- reports

def employment_category_counts(fact: DataFrame) -> DataFrame:
    """Respondents per (employment category, remote-work answer) and their share of all.

    Remote-work answers are free text, so the grand total comes from the
    histogram of counts rather than a window over all groups.
    """
    n = group_counts(fact, ["employment_category", "remote_work"], "n").withColumn(
        "n", F.col("n").cast("long"))
    n = over_count_histogram(n, "n", total_col="all_rows")
    return n.select("employment_category", "remote_work", "n",
                    rounded_percentage("n", "all_rows").alias("pct_of_all"))


def language_popularity(fact: DataFrame, col: str = "languages_used") -> DataFrame:
    """Respondents naming each language, their share of answering rows, and a rank.

    Each answering row emits its distinct non-empty options plus one NULL
    marker, so a single aggregation counts both the options and the
    answering rows (the marker's group); no join or second scan is needed.
    """
    answering = fact.where(F.col(col).isNotNull() & (F.col(col) != NO_ANSWER))
    options = F.array_distinct(F.filter(F.split(F.col(col), ";", -1), lambda o: o != ""))
    exploded = answering.select(F.explode(F.concat(
        F.array(F.lit(None).cast("string")), options)).alias("language"))
    counts = group_counts(exploded, ["language"], "n_respondents").withColumn(
        "n_respondents", F.col("n_respondents").cast("long"))
    # Options are free text: the answering total and the rank come from the
    # histogram of counts, not from windows over every option.
    with_total = over_count_histogram(counts, "n_respondents",
                                      marker=F.col("language").isNull(), marker_col="answering")
    options = with_total.where(F.col("language").isNotNull())
    ranked = over_count_histogram(options, "n_respondents", rank_col="popularity_rank")
    return ranked.select("language", "n_respondents",
                         rounded_percentage("n_respondents", "answering").alias("pct_of_answering"),
                         "popularity_rank")


def ai_sentiment_by_devtype(fact: DataFrame) -> DataFrame:
    """Distribution of AI sentiment answers within each developer type."""
    n = group_counts(fact, ["developer_type", "ai_sentiment"], "n")
    return share_of_group(n, ["developer_type"], "n", "type_total", "share_pct").select(
        "developer_type", "ai_sentiment", F.col("n").cast("long").alias("n"), "type_total",
        "share_pct")


def experience_distribution(fact: DataFrame) -> DataFrame:
    """Respondents per recoded professional-years answer, with its integer value."""
    n = group_counts(fact, ["years_coding_professional"], "n")
    c = F.col("years_coding_professional")
    return n.select("years_coding_professional",
                    F.when(is_ascii_digits(c), c.try_cast("int")).alias("years_num"),
                    F.col("n").cast("long").alias("n"))


def approx_compensation_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of yearly USD compensation per country."""
    comp = F.col("compensation_yearly_usd")
    rows = fact.where(is_ascii_digits(comp))
    q = rows.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n_with_comp"),
        F.percentile_approx(comp.cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return q.select("country", "n_with_comp", *[F.col("q")[i].alias(n) for i, n in
                                                 enumerate(("p25", "p50", "p75", "p90"))])


def approx_distinct_respondents_by_country(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and an approximate distinct-id count (HyperLogLog++) per country."""
    return fact.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("response_id", rsd).cast("long").alias("approx_distinct_ids"))


def duplicate_response_ids(raw_rows: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Ids on two or more raw rows, with their count before and after cleaning.

    Both inputs are tagged and unioned, so one aggregation by id counts both.
    """
    tagged = (raw_rows.select("response_id", F.lit(1).alias("is_raw"))
              .unionByName(clean_rows.select("response_id", F.lit(0).alias("is_raw"))))
    g = tagged.where(F.col("response_id").isNotNull()).groupBy("response_id").agg(
        F.sum("is_raw").cast("long").alias("n_raw_rows"),
        F.sum(1 - F.col("is_raw")).cast("long").alias("n_clean_rows"))
    return g.where(F.col("n_raw_rows") >= 2).withColumn(
        "still_duplicate", F.col("n_clean_rows") > 1)


def sanitize_headers(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Each header with its 1-based position, sanitised name and whether it changed."""
    clean = sanitized_columns(columns)
    rows = [(i, raw, c, raw != c) for i, (raw, c) in enumerate(zip(columns, clean), start=1)]
    return spark.createDataFrame(
        rows, "position int, raw_name string, clean_name string, changed boolean")


# ---------------------------------------------------------------- table jobs

def developer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dev_responses")


def raw_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_developer_rows(developer_rows(spark, data_dir))


def developer_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_responses(stage_developer(raw_developer(spark, data_dir)))


def ingest_developer_csv(spark: SparkSession, path: str, target: str, fmt: str = "parquet",
                         options: Mapping[str, str] | None = None,
                         schema: StructType | str | None = None) -> DataFrame:
    """Read CSV export files, clean them and overwrite the raw table at ``target``."""
    rows = read_survey_csv(spark, path, schema)
    stored = materialize_table(ingest_developer_rows(rows), target, fmt=fmt, options=options)
    log.info("developer rows: raw %s, columns %s, clean %s", rows.count(),
             len(stored.columns), stored.count())
    return stored


def ingest_developer_survey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export into the raw developer table, replacing it in full.

    Raw and clean row counts and the column count are reported after the
    write; both counts come from Parquet footers, not from a rescan.
    """
    rows = developer_rows(spark, data_dir)
    stored = replace_table(ingest_developer_rows(rows), warehouse_dir(spark), "raw_developer")
    log.info("developer rows: raw %s, columns %s, clean %s", rows.count(),
             len(stored.columns), stored.count())
    return stored


def stage_developer_survey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_view(stage_developer(raw_developer(spark, data_dir)), "stg_developer")


def survey_responses_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "fact_developer")
    return materialize_table(developer_fact(spark, data_dir), run, "fact_survey_responses")


def employment_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_category_counts(developer_fact(spark, data_dir))


def language_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_popularity(developer_fact(spark, data_dir))


def ai_sentiment_by_devtype_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ai_sentiment_by_devtype(developer_fact(spark, data_dir))


def experience_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_distribution(developer_fact(spark, data_dir))


def approx_compensation_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_compensation_quantiles(developer_fact(spark, data_dir))


def approx_distinct_respondents_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_respondents_by_country(developer_fact(spark, data_dir))


def duplicate_response_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = developer_rows(spark, data_dir)
    return duplicate_response_ids(rows, ingest_developer_rows(rows))


def sanitize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sanitize_headers(spark, developer_rows(spark, data_dir).columns)


def remote_work_by_country(fact: DataFrame) -> DataFrame:
    """Share of each remote-work answer within each (trimmed) country."""
    n = group_counts(fact, ["country", "remote_work"], "n")
    return share_of_group(n, ["country"], "n", "country_total", "share_pct").select(
        "country", "remote_work", F.col("n").cast("long").alias("n"), "country_total",
        "share_pct")


def compensation_by_experience(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate compensation quartiles per professional-years answer and employment category."""
    comp = F.col("compensation_yearly_usd")
    q = fact.where(is_ascii_digits(comp)).groupBy(
        "years_coding_professional", "employment_category").agg(
        F.count(F.lit(1)).cast("long").alias("n_with_comp"),
        F.percentile_approx(comp.cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("years_coding_professional", "employment_category", "n_with_comp",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def remote_work_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_work_by_country(developer_fact(spark, data_dir))


def compensation_by_experience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compensation_by_experience(developer_fact(spark, data_dir))


def ai_usage_by_experience(fact: DataFrame) -> DataFrame:
    """Share of each AI-tool usage answer within each recoded professional-years answer."""
    n = group_counts(fact, ["years_coding_professional", "ai_usage"], "n")
    return share_of_group(n, ["years_coding_professional"], "n", "experience_total",
                          "share_pct").select(
        "years_coding_professional", "ai_usage", F.col("n").cast("long").alias("n"),
        "experience_total", "share_pct")


def ai_usage_by_experience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ai_usage_by_experience(developer_fact(spark, data_dir))
