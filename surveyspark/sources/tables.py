"""Table storage: named inputs, full overwrites, views and a shared workspace.

Tables are Parquet folders addressed by path, plus temporary views that give
them logical names. Storage that outlives a job goes under the shared folder
the cluster names in ``spark.checkpoint.dir``, or, where that is unset, under
the session's warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_sources(spark: SparkSession, sources: Mapping[str, DataFrame]) -> None:
    """Give raw inputs the logical names that models read."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet",
                    options: Mapping[str, str] | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Replace a stored table in full.

    Spark refuses to overwrite a path the same plan reads, so every layer
    writes to its own target.
    """
    writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a named view that stores no rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, target: str, name: str | None = None, fmt: str = "parquet",
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Store a model as a table rebuilt in full, optionally named as a view."""
    overwrite_table(df, target, fmt, options)
    reader = df.sparkSession.read.format(fmt).schema(df.schema).options(**(options or {}))
    stored = reader.load(target)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and checkpoints of this library.

    Reads ``spark.checkpoint.dir`` from the session; without it, a folder in
    the warehouse directory is used and registered for checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_surveyspark"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the workspace for one run of ``job``."""
    return f"{workspace_root(spark)}/surveyspark/{job}/{uuid.uuid4().hex}"


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of tables that jobs replace in full."""
    return f"{workspace_root(spark)}/surveyspark/warehouse"


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Path, size and modification time of every file of a table; contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir.rstrip('/')}/{name}.parquet")
             .select("path", "length", "modificationTime"))
    return tuple(sorted(tuple(r) for r in files.collect()))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the stored copy.

    Used where a plan needs two passes over a narrow table derived from wide
    input (text lines): the input is parsed once, the passes read the stored
    copy, and a lost executor recomputes nothing before the checkpoint.
    """
    workspace_root(df.sparkSession)
    return df.checkpoint(eager=True)
