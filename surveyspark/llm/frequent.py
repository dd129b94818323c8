"""Choose the most used words of a corpus for tables of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_uses(words: DataFrame, most: int) -> int:
    """A number of ``uses`` that at most ``most`` rows of ``words`` reach.

    Rows are counted by the order of magnitude of their uses, in eighths of a
    doubling, so the driver sees a few hundred numbers for any corpus. The
    result is the lowest such bound at which a count starts, or one above all
    uses if even the most used words are too many.
    """
    levels = (words.groupBy(F.floor(8 * F.log2("uses")).alias("level"))
              .agg(F.count("*").alias("words"), F.min("uses").alias("least"),
                   F.max("uses").alias("largest")).orderBy(F.desc("level")).collect())
    bound, total = (levels[0].largest + 1 if levels else 1), 0
    for level in levels:
        total += level.words
        if total > most:
            break
        bound = level.least
    return bound
