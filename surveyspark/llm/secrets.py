"""Find credentials in documents, linking the parts of multipart ones.

Strong patterns are always reported. A bare 40-character key or a service
address proves nothing alone, so each is reported only when the parts that
complete it lie in the same scope, a stretch of text around it. Found spans and
other long values don't count as text, so a session token between two parts
doesn't part them. The scope join looks from each span to the nearest parts
before and after it in the sorted spans of a document, so its cost follows the
number of spans, not of pairs. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.sources.tables import read_table

SCOPE_CHARS = 200
SCOPE_LIMIT = 4096  # parts further apart are never linked, whatever lies between them

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
BARE_KEY = r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = (r"(?:https?|wss?|ftps?|s3|amqps?|redis|mongodb|mysql|postgres(?:ql)?)"
            r"""://[^\s"'<>]+""")
LONG_VALUE = r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{64,2048}(?![A-Za-z0-9+/_.=-])"

# kind: (pattern, group that must have a least length, that length), in report order
STRONG = {"assign": (ASSIGNMENT, 2, 8), "access": (ACCESS_ID, 0, 16), "hex": (HEX_STRING, 0, 32)}
WEAK = {"key": (BARE_KEY, 0, 40), "endpoint": (ENDPOINT, 0, 1)}
UNREPORTED = {"value": (LONG_VALUE, 0, 64)}


def _matches(kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern with the length of the text before each since the last."""
    regex = F.lit(pattern)
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                          F.regexp_extract_all("text", regex, F.lit(0)).alias("match"),
                          F.regexp_extract_all("text", regex, F.lit(group)).alias("value"))
    found = F.filter(pieces, lambda p: p["match"].isNotNull())
    return F.transform(found, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(order).alias("kind_order"), i.alias("number"),
        F.length(p["gap"]).cast("long").alias("gap"),
        F.length(p["match"]).cast("long").alias("size"),
        (F.length(p["value"]) >= least).alias("valid")))


def find_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Spans of credentials: ``(document_no, doc_id, kind, kind_order, start, end)``.

    Positions are code points, the end exclusive. A ``key`` needs an access
    identifier with at most ``scope`` characters of text between them, long values
    and other spans not counted; an ``endpoint`` needs an access identifier and a
    secret there. A document
    without spans (a null or empty text too) keeps one row with a null
    ``kind``, and repeated rows count as documents of their own:
    ``document_no`` numbers the rows by their place in the stored table.
    """
    kinds = {**STRONG, **WEAK, **UNREPORTED}
    found = F.concat(*[_matches(kind, order, *spec)
                       for order, (kind, spec) in enumerate(kinds.items())])
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("document_no"))
            .select("document_no", "doc_id", F.explode_outer(found).alias("m"))
            .select("document_no", "doc_id", "m.*").repartition("document_no"))
    before = (Window.partitionBy("document_no", "kind").orderBy("number")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    spans = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))

    # Characters before each span that no span covers.
    ordered = Window.partitionBy("document_no").orderBy("start", "end", "kind_order")
    covered = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("bare", F.greatest(F.col("start") - F.coalesce(covered, F.lit(0)),
                                                F.lit(0)))
    spans = spans.withColumn("place", F.sum("bare").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    past = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coming = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def near(*wanted: str) -> Column:
        part = F.when(F.col("valid") & F.col("kind").isin(*wanted), F.struct(
            "place", "start", "end"))
        before = F.last(part, ignorenulls=True).over(past)
        after = F.first(part, ignorenulls=True).over(coming)
        return (F.coalesce((F.col("place") - before["place"] <= scope)
                           & (F.col("start") - before["end"] <= SCOPE_LIMIT), F.lit(False))
                | F.coalesce((after["place"] - F.col("place") <= scope)
                             & (after["start"] - F.col("end") <= SCOPE_LIMIT), F.lit(False)))

    has_id, has_secret = near("access"), near("assign", "hex", "key")
    linked = (F.when(F.col("kind") == "key", has_id)
              .when(F.col("kind") == "endpoint", has_id & has_secret)
              .otherwise(~F.col("kind").isin(*UNREPORTED)))
    reported = F.col("valid") & F.col("linked")
    return (spans.withColumn("linked", linked)
            .select("document_no", "doc_id", *[F.when(reported, F.col(c)).alias(c) for c in
                                               ("kind", "kind_order", "start", "end")]))


def summarise_secrets(spans: DataFrame) -> DataFrame:
    """One row per document: counts of the strong kinds and all spans as text."""
    def listed(condition: Column) -> Column:
        entries = F.sort_array(F.collect_list(F.when(condition, F.struct(
            "start", "kind_order", F.concat_ws(":", "kind", "start", "end").alias("label")))))
        return F.array_join(entries["label"], ",")

    strong = F.col("kind").isin(*STRONG)
    return (spans.groupBy("document_no")
            .agg(F.first("doc_id").alias("doc_id"),
                 *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in STRONG],
                 F.sha2(listed(strong), 256).alias("base_sha256"),
                 listed(F.col("kind").isNotNull()).alias("spans"))
            .drop("document_no"))


def find_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all ``documents`` for credentials."""
    return summarise_secrets(find_secrets(read_table(spark, data_dir, "documents")))
