"""Tables that stay readable while they are replaced."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveyspark.sources import versions
from surveyspark.sources.versions import current_table, replace_table


def test_a_stopped_load_leaves_the_earlier_table(spark, scratch):
    with pytest.raises(FileNotFoundError):
        current_table(spark, scratch, "numbers")
    replace_table(spark.range(10), scratch, "numbers")
    stopped = spark.range(0, 100, 1, 4).where(
        F.when(F.col("id") == 90, F.raise_error(F.lit("stopped"))).cast("string").isNull())
    with pytest.raises(Exception, match="stopped"):
        replace_table(stopped, scratch, "numbers")
    assert current_table(spark, scratch, "numbers").count() == 10
    assert len(os.listdir(f"{scratch}/numbers/loads")) == 1


def test_a_table_can_be_replaced_from_itself_and_keeps_one_earlier_version(spark, scratch):
    reader = replace_table(spark.range(10), scratch, "numbers")
    for _ in range(3):
        before = reader
        reader = replace_table(reader.unionAll(reader), scratch, "numbers")
        assert before.count() * 2 == reader.count()
    assert current_table(spark, scratch, "numbers").count() == 80
    assert len(os.listdir(f"{scratch}/numbers/loads")) == 2


def test_versions_of_other_processes_stay(spark, scratch, monkeypatch):
    replace_table(spark.range(1), scratch, "numbers")
    monkeypatch.setattr(versions, "_written", {})  # as in a process that starts later
    for n in (2, 3, 4):
        replace_table(spark.range(n), scratch, "numbers")
    assert len(os.listdir(f"{scratch}/numbers/loads")) == 3
    assert current_table(spark, scratch, "numbers").count() == 4


def test_ingest_replaces_the_current_raw_table(spark, sf0001):
    from surveyspark.plans import health
    from surveyspark.sources.tables import warehouse_dir
    lines = health.health_lines(spark, sf0001).count()
    for _ in range(2):
        assert health.ingest_health_records_job(spark, sf0001).count() == lines
    assert current_table(spark, warehouse_dir(spark), "raw_health").count() == lines
