"""Cut CSV files into records with many tasks per file.

A line break ends a record only outside quotes, and whether a place lies inside
them depends on all quotes before it. So every block of a file is read on its
own and its quotes are counted; the sums tell which blocks begin inside quotes.
Then each block is cut into records, and the few that cross a block's end are
put together. Quotes within a field must be doubled, as exports write them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.sources.tables import checkpointed

_PIECES = "source_path string, block long, part int, is_first boolean, record string"
_NAMES = [field.split()[0] for field in _PIECES.split(", ")]
_TYPES = (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
HEAD, TAIL = 0, 1  # a part that goes on from the block before, or into the next one


def _cut_batches(batches: Iterator[pa.RecordBatch], quoted: set[tuple[str, int]]
                 ) -> Iterator[pa.RecordBatch]:
    """Whole records of each block, and the parts of records at its ends."""
    at: tuple[str, int] | None = None
    lines: list[str] = []
    inside = head = first = False
    out: list[tuple] = []

    def put(part: int | None) -> None:
        record = "\n".join(lines)
        if part is None:
            record = record.removesuffix("\r")
        if record or part is not None:
            out.append((*at, part, first, record))
        lines.clear()

    for batch in batches:
        for path, block, line in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, block) != at:
                if lines:
                    put(HEAD if head else TAIL)
                at = (path, block)
                inside = head = at in quoted
                first = block == 0
            lines.append(line)
            inside ^= bool(line.count('"') % 2)
            if not inside:
                put(HEAD if head else None)
                head = first = False
        yield _table(out)
    if lines:
        put(HEAD if head else TAIL)
    yield _table(out)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(_TYPES)
    rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)],
                                      names=_NAMES)


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(source_path, is_first, record)``: the text of every record of CSV files.

    ``is_first`` marks each file's header. Empty lines between records are left
    out. The driver keeps one entry for each block that begins inside quotes,
    at most one for 128 MB of input with Spark's usual settings.
    """
    lines = checkpointed(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("block"), "value"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    before = (Window.partitionBy("source_path").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    quoted = (lines.groupBy("source_path", "block").agg(F.sum(quotes).alias("quotes"))
              .withColumn("before", F.sum("quotes").over(before)).where("before % 2 = 1").collect())
    pieces = lines.mapInArrow(
        partial(_cut_batches, quoted={(r.source_path, r.block) for r in quoted}), _PIECES)
    order = Window.partitionBy("source_path").orderBy("block", "part")
    crossing = (pieces.where("part is not null")
                .withColumn("number", F.sum(F.col("part")).over(order))
                .groupBy("source_path", "number").agg(
        F.max("is_first").alias("is_first"),
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "part", "record")))["record"],
                     "\n").alias("record"))
                .withColumn("record", F.regexp_replace("record", "\\r\\z", "")))
    wanted = ("source_path", "is_first", "record")
    return pieces.where("part is null").select(*wanted).unionByName(crossing.select(*wanted))
