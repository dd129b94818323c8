"""Tables that are replaced in full while others read them.

Every load of a table is a folder of its own, and an empty marker file, made
only once the folder is complete, names the current one. Readers follow the
newest marker. A load that stops leaves no marker, so the earlier table stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LOADS, MARKERS = "loads", "current"

# Folders that this process wrote, by table; only these are ever removed.
_written: dict[str, list[str]] = {}


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _newest_marker(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and load of the newest marker ``number.load``."""
    files, folder = _files(spark, f"{table}/{MARKERS}")
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    found = [(int(number), load) for number, _, load in (n.partition(".") for n in names)
             if number.isdigit() and load]
    return max(found, default=None)


def _remove(spark: SparkSession, table: str, load: str) -> None:
    files, folder = _files(spark, f"{table}/{LOADS}/{load}")
    files.delete(folder, True)
    _written[table].remove(load)


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` under ``root`` and return it.

    ``df`` may read the current version. If the write fails, its folder is
    removed and the current version stays. The version just replaced is kept
    for readers that have begun with it; older ones that this process wrote are
    removed, those of other processes never.
    """
    spark, table, load = df.sparkSession, f"{root.rstrip('/')}/{name}", uuid.uuid4().hex
    _written.setdefault(table, []).append(load)
    try:
        df.write.parquet(f"{table}/{LOADS}/{load}")
    except Exception:
        _remove(spark, table, load)
        raise
    before = _newest_marker(spark, table)
    number = before[0] + 1 if before else 1
    files, marker = _files(spark, f"{table}/{MARKERS}/{number:012d}.{load}")
    files.create(marker, False).close()
    for old in list(_written[table]):
        if old != load and not (before and old == before[1]):
            _remove(spark, table, old)
    return current_table(spark, root, name)


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table, found by its name alone."""
    table = f"{root.rstrip('/')}/{name}"
    newest = _newest_marker(spark, table)
    if newest is None:
        raise FileNotFoundError(f"no complete version of table {name!r} under {root}")
    return spark.read.parquet(f"{table}/{LOADS}/{newest[1]}")
