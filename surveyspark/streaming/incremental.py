"""Incremental loads of newly delivered health files into the raw and fact tables.

The file stream source records which files it has taken (in its checkpoint);
``availableNow`` turns it into a batch job that loads only files not loaded
before, in micro-batches of whole files. Each micro-batch writes its raw
rows, fact rows and per-file ledger into folders named by the batch id, so a
batch replayed after a crash overwrites its own output. Lines whose source file
the ledger has from an earlier batch are compared with those loaded from it, so
every line lands exactly once whatever the batching, stops, reruns and repeated
deliveries, and also if a source file arrives in several parts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.operators.aggregates import count_where
from surveyspark.plans import health
from surveyspark.sources.fixed_width import read_layout
from surveyspark.streaming.sources import read_delivered_lines, run_available

LOADED_FILES = "loaded_files"


def load_new_files(spark: SparkSession, inbox: str, layout: DataFrame, root: str,
                   max_files_per_batch: int | None = None) -> None:
    """Load every file in ``inbox`` not loaded before into ``root/raw`` and ``root/fact``."""
    fields = read_layout(layout)
    layout_rows = spark.createDataFrame(
        [(f.name, f.start, f.width, f.cut_at_ingest) for f in fields],
        "field_name string, start_pos int, width int, cut_at_ingest boolean")
    gh = F.col("general_health")
    kept = gh.isNotNull() & ~gh.isin(list(health.EXCLUDED_GENERAL_HEALTH))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A file delivered again is loaded already, but it may also be a further part.
        earlier = spark.read.schema("source_file string, batch long").option(
            "ignoreMissingFiles", "true").parquet(f"{root}/{LOADED_FILES}") if batch_id else None
        if earlier is not None:
            known = earlier.where(F.col("batch") < batch_id).select("source_file").distinct()
            again = batch.join(known, "source_file", "left_semi")
            if not again.isEmpty():
                loaded = spark.read.parquet(f"{root}/raw").where(F.col("batch") < batch_id)
                batch = batch.join(known, "source_file", "left_anti").unionByName(
                    again.join(loaded.select(health.KEY), health.KEY, "left_anti"))
        rows = health.ingest_lines(batch, layout_rows,
                                   keep=(health.KEY, "source_file", "received_at"))
        rows = rows.dropDuplicates([health.KEY])  # a file delivered twice in one batch
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            part = f"batch={batch_id:012d}"
            rows.drop("source_file", "received_at").write.mode("overwrite").parquet(
                f"{root}/raw/{part}")
            fact = health.health_outcomes(health.stage_health(rows))
            fact.write.mode("overwrite").parquet(f"{root}/fact/{part}")
            ledger = rows.groupBy("source_file").agg(
                F.min("received_at").alias("received_at"),
                F.count(F.lit(1)).cast("long").alias("n_lines"),
                count_where(kept).alias("n_fact_rows"))
            ledger.write.mode("overwrite").parquet(f"{root}/{LOADED_FILES}/{part}")
        finally:
            rows.unpersist()

    lines = read_delivered_lines(spark, inbox, max_files_per_batch)
    run_available(lines.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}").drop("batch")


def loaded_raw(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "raw")


def loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "fact")


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded file: first delivery time, raw lines and fact rows."""
    return _table(spark, root, LOADED_FILES).groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.sum("n_lines").alias("n_lines"),
        F.sum("n_fact_rows").alias("n_fact_rows"))
