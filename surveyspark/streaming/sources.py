"""Streaming readers of delivered files and the epoch-folder snapshot sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Delivered health lines: one row per line of a delivered file.
LINE_SCHEMA = "line_no long, source_file string, received_at timestamp, line string"


def read_delivered(spark: SparkSession, inbox: str, schema: StructType | str,
                   fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files arriving in ``inbox``, oldest first, with a fixed schema.

    Files count as new whatever their modification time: a late delivery is
    often much older than the newest file.
    """
    reader = (spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(inbox)


def read_delivered_lines(spark: SparkSession, inbox: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return read_delivered(spark, inbox, LINE_SCHEMA, "parquet", max_files_per_trigger)


def run_available(writer, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    query.awaitTermination()
    return query


def snapshot_writer(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink writing each complete result to ``target/epoch=<id>``.

    A replayed micro-batch rewrites its own folder, so the newest epoch always
    holds exactly one complete result.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/epoch={epoch_id:012d}")
    return write


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The result of the newest epoch written by :func:`snapshot_writer`."""
    snaps = spark.read.parquet(target)
    newest = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(newest, "epoch", "left_semi").drop("epoch")
