"""Remove passages of three lines or more that already occurred in the corpus.

Every three consecutive lines form a window, and so does the whole of a shorter
text, whose copies would stay otherwise. Windows are hashed, repeated
hashes are found over the whole corpus, and all but the first occurrence mark
their lines. Overlapping marks merge, so a long repeated passage goes as one.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.skew import splittable_keys
from surveyspark.sources.tables import read_table

WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut from ``text``.

    The first occurrence is the one with the smallest ``doc_id``, then the
    smallest line number; within a document later repeats go as well. Adds
    ``removed_lines`` (replacing a column of that name); all other columns are
    kept as they are. A null text stays null, a text shorter than a window
    goes only as a copy of another whole text, a text whose every line repeats
    becomes empty, windows of blank lines stay, and rows equal in both id and text keep and lose the same lines.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed_lines")]
    rows = docs.select(
        F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("document"),
        F.struct(*others).alias("other"), F.split("text", "\n", -1).alias("lines"))

    lines = F.col("lines")
    shifted = [F.slice(lines, k + 1, F.greatest(F.size(lines), F.lit(0))).alias(f"l{k}")
               for k in range(window)]
    exploded = rows.select("document", F.posexplode(F.arrays_zip(*shifted)).alias("at", "part"))
    parts = [F.col(f"part.l{k}") for k in range(window)]
    # Blank lines alone are no passage.
    has_text = F.concat_ws("", *parts).rlike(r"\S")
    windows = exploded.where((parts[-1].isNotNull() | (F.col("at") == 0)) & has_text).select(
        F.struct("document", "at").alias("place"),
        F.xxhash64(*parts).alias("hash_a"), F.xxhash64(F.lit(window), *parts).alias("hash_b"))
    repeated = (windows.groupBy("hash_a", "hash_b")
                .agg(F.count("*").alias("times"), F.min("place").alias("first_place"))
                .where("times > 1").drop("times"))
    repeated = splittable_keys(repeated, "hash_a", "hash_b")
    later = (windows.join(repeated, ["hash_a", "hash_b"]).where("place <> first_place")
             .groupBy("place.document").agg(F.collect_set("place.at").alias("starts")))

    marked = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + window - 1)))
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.when(F.col("starts").isNull(), numbers).otherwise(F.array_except(numbers, marked))
    result = (rows.join(later, "document", "left")
              .select("other", "lines", F.when(lines.isNotNull(), kept).alias("kept")))
    text = F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n")
    return result.select(*[text.alias("text") if c == "text" else F.col(f"other.`{c}`")
                           for c in docs.columns if c != "removed_lines"],
                         F.coalesce(F.size(lines) - F.size("kept"), F.lit(0))
                         .alias("removed_lines"))


def remove_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated line windows from all ``documents``."""
    return (remove_repeated_lines(read_table(spark, data_dir, "documents"))
            .select("doc_id", "text", "removed_lines"))
