"""Models and surveys side by side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyspark.operators.ordering import numbered_rows
from surveyspark.plans import health, revisions
from surveyspark.plans.health_sql import STATE_RATE_REVISIONS_SQL
from tests.compare import assert_same


def test_rows_are_numbered_across_tasks(spark):
    rows = spark.range(0, 5000, 1, 7).select("id", (F.col("id") * 7919 % 100).alias("value"))
    got = numbered_rows(rows, [F.desc("value"), F.asc("id")], "number").collect()
    want = sorted(got, key=lambda r: (-r.value, r.id))
    assert [r.number for r in want] == list(range(1, 5001))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_revisions_match_independent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(revisions.state_rate_revisions_job(spark, data_dir), data_dir,
                STATE_RATE_REVISIONS_SQL)


def test_stored_counts_grow_by_new_files_only(spark, sf001, scratch):
    lines, layout = health.health_lines(spark, sf001), health.health_layout(spark, sf001)
    early = lines.where("received_at < timestamp '2023-10-01'").persist()
    revisions.add_deliveries(early, layout, scratch)
    # A broken copy of an earlier file must not be read again.
    again = early.withColumn("line", F.lit("")).unionByName(lines.join(
        early.select("source_file").distinct(), "source_file", "left_anti"))
    counts = revisions.add_deliveries(again, layout, scratch)
    whole = revisions.add_deliveries(lines, layout, f"{scratch}/whole")
    assert counts.exceptAll(whole).isEmpty() and whole.exceptAll(counts).isEmpty()
    assert revisions.add_deliveries(lines, layout, scratch).count() == whole.count()
