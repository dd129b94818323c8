"""Which technologies developers use, together and by kind of employment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.metrics import rounded_percentage
from surveyspark.functions.text import is_ascii_digits
from surveyspark.operators.filters import require_not_null
from surveyspark.operators.windows import over_count_histogram
from surveyspark.plans.developer import NO_ANSWER, developer_fact, raw_developer
from surveyspark.sources.tables import checkpointed

# Kinds of technology and the answers of the raw table that name them.
PAIRED_KINDS = {"language": "language_have_worked_with", "database": "database_have_worked_with",
                "platform": "platform_have_worked_with", "tool": "tools_tech_have_worked_with"}

# Kinds of technology and the answers of the responses fact that name them.
REPORTED_KINDS = {"language": "languages_used", "database": "databases_used"}


def named_options(col: str) -> Column:
    """Distinct non-empty options of a multi-select answer; NULL without an answer."""
    options = F.filter(F.split(col, ";", -1), lambda o: o != "")
    return F.when(F.col(col) != NO_ANSWER, F.array_distinct(options))


def technology_pairs(raw: DataFrame) -> DataFrame:
    """How often two technologies are named together, and the lift over chance.

    Each row's sorted items are preceded by an empty one, so a single
    aggregation counts the pairs, the rows of each item (its pairs with the
    empty item) and all rows (the empty item with itself).
    """
    def items(kind: str, names: Column) -> Column:
        return F.transform(F.coalesce(names, F.array().cast("array<string>")),
                           lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("name")))

    found = F.concat(*[items(kind, named_options(col)) for kind, col in PAIRED_KINDS.items()])
    rows = (require_not_null(raw, ["response_id"]).select(F.array_sort(found).alias("items"))
            .where(F.size("items") > 0)
            .select(F.concat(items("", F.array(F.lit(""))), "items").alias("items")))
    pairs = F.flatten(F.transform("items", lambda first, i: F.transform(
        F.slice("items", i + 1, F.size("items")),
        lambda second: F.struct(first.alias("first"), second.alias("second")))))
    counts = checkpointed(rows.select(F.explode(pairs).alias("pair"))
                          .groupBy("pair.first", "pair.second").agg(F.count("*").alias("n")))

    total = counts.where("second.kind = ''").first()
    single = counts.where("first.kind = '' and second.kind <> ''")
    both = counts.where("first.kind <> '' and first <> second").withColumnRenamed("n", "n_both")
    for side in ("first", "second"):
        both = both.join(single.select(F.col("second").alias(side), F.col("n").alias(f"n_{side}")),
                         side)
    lift = (F.col("n_both").cast("double") * F.lit(total.n if total else 0)
            / (F.col("n_first").cast("double") * F.col("n_second")))
    return both.select(
        F.col("first.kind").alias("first_kind"), F.col("first.name").alias("first_name"),
        F.col("second.kind").alias("second_kind"), F.col("second.name").alias("second_name"),
        "n_both", "n_first", "n_second", lift.alias("lift"))


def workforce_report(fact: DataFrame) -> DataFrame:
    """Use, rank and median pay of each technology within each employment category.

    Each answer also emits a NULL technology, whose count is the number of
    answering rows. The median is the smallest amount with at least half of
    the amounts at or below it.
    """
    answers = [F.struct(F.lit(kind).alias("kind"), named_options(col).alias("options"))
               for kind, col in REPORTED_KINDS.items()]
    pay = F.col("compensation_yearly_usd")
    amount = F.when(is_ascii_digits(pay), pay.cast("double")).alias("amount")
    named = (fact.select("employment_category", amount, F.inline(F.array(*answers)))
             .where("options is not null")
             .select("employment_category", "kind", "amount", F.explode(F.concat(
                 F.array(F.lit(None).cast("string")), "options")).alias("technology")))
    keys = ["employment_category", "kind"]
    counts = named.groupBy(*keys, "technology").agg(
        F.count("*").alias("n_respondents"), F.count("amount").alias("n_with_comp"),
        F.expr("percentile_disc(0.5) within group (order by amount)").alias("median_comp"))
    counts = over_count_histogram(counts, "n_respondents", marker=F.col("technology").isNull(),
                                  marker_col="answering", by=keys)
    ranked = over_count_histogram(counts.where("technology is not null"), "n_respondents",
                                  rank_col="popularity_rank", by=keys)
    return ranked.select(*keys, "technology", "n_respondents",
                         rounded_percentage("n_respondents", "answering").alias("pct_of_answering"),
                         "popularity_rank", "n_with_comp", "median_comp")


def technology_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return technology_pairs(raw_developer(spark, data_dir))


def workforce_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce_report(developer_fact(spark, data_dir))
