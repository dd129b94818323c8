"""Round trips through real files: fixed-width text, survey CSV and Parquet tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveyspark.sources.fixed_width import read_fixed_width, read_layout
from surveyspark.sources.survey_csv import read_survey_csv, write_survey_csv
from surveyspark.sources.tables import materialize_table, overwrite_table

LAYOUT = [("state_code", 1, 2, True), ("interview_month", 3, 2, False),
          ("general_health", 6, 1, True), ("income", 8, 2, True)]


def _layout(spark):
    return spark.createDataFrame(LAYOUT, "field_name string, start_pos int, width int, "
                                         "cut_at_ingest boolean")


def test_fixed_width_text_files(spark, scratch):
    folder = os.path.join(scratch, "delivery")
    os.makedirs(folder)
    with open(os.path.join(folder, "wk01.dat"), "w", encoding="utf-8", newline="") as fh:
        fh.write("0612 3 04\r\n")          # CRLF line ending
        fh.write("\n")                      # empty line
        fh.write("0701\n")                  # cut short after the month
        fh.write("é812 5 11\n")             # a non-ASCII character counts as one
    out = read_fixed_width(spark, folder, _layout(spark)).drop("source_file").collect()
    got = sorted(tuple(r) for r in out)
    assert got == sorted([("06", "3", "04"), ("", "", ""), ("07", "", ""), ("é8", "5", "11")])
    assert [f.name for f in read_layout(_layout(spark))][:2] == ["state_code", "interview_month"]


def test_survey_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up answers exercising quoting: a line break, quotes, commas, outer spaces,
    # an empty string, NULL and the "NA" marker.
    rows = [(1, 'Developer, "full stack"\nsecond line', " padded ", "NA"),
            (2, "", None, "a;b;c"),
            (None, "tab\there", "x", None)]
    schema = "response_id long, dev_type string, country string, languages string"
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "export")
    write_survey_csv(df, folder, num_files=2)
    back = read_survey_csv(spark, folder, schema=df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    inferred = read_survey_csv(spark, folder)
    assert dict(inferred.dtypes)["languages"] == "string"


def test_overwrite_replaces_the_whole_table(spark, scratch):
    target = os.path.join(scratch, "table")
    overwrite_table(spark.range(10), target)
    stored = materialize_table(spark.range(3).withColumn("x", F.lit("a")), target, "t_overwrite")
    assert stored.count() == 3 and spark.table("t_overwrite").count() == 3


def test_ingest_health_from_text_files(spark, scratch):
    from surveyspark.plans.health import ingest_health
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "wk02.dat"), "w", encoding="utf-8", newline="") as fh:
        fh.write(" 612 3 04\n07\n\n\n\n08\r12\r\n")
    layout = spark.createDataFrame(
        [("state_code", 1, 2, True), ("interview_year", 3, 2, True),
         ("general_health", 6, 1, True)], "field_name string, start_pos int, width int, "
                                          "cut_at_ingest boolean")
    stored = ingest_health(spark, folder, layout, os.path.join(scratch, "raw"))
    got = sorted((r.state_code, r.interview_year, r.general_health) for r in stored.collect())
    assert got == [("", "", "")] * 3 + [("07", "", ""), ("08", "\r1", "\r"), ("6", "12", "3")]
    assert sorted(r.copy_no for r in stored.where("state_code = ''").collect()) == [1, 2, 3]


def test_text_ingest_feeds_the_model_split(spark, sf0001, scratch, monkeypatch):
    from surveyspark.plans import features, health
    monkeypatch.setattr(health, "COPIES_PER_TASK", 2)
    lines = health.health_lines(spark, sf0001)
    lines.select("line").union(lines.select("line").limit(5)).write.text(f"{scratch}/files")
    raw = health.ingest_health(spark, f"{scratch}/files", health.health_layout(spark, sf0001),
                               f"{scratch}/raw", "json")
    assert raw.select("line_sha256", "copy_no").distinct().count() == lines.count() + 5
    fact = health.health_outcomes(health.stage_health(health.with_line_numbers(raw)))
    split = features.split(features.base_features(features.training_rows(fact)))
    assert {r.is_test for r in split.select("is_test").distinct().collect()} == {True, False}


def test_developer_csv_becomes_the_raw_table(spark, sf0001, scratch):
    from surveyspark.plans import developer
    from surveyspark.sources.survey_csv import write_survey_csv
    rows = developer.developer_rows(spark, sf0001)
    write_survey_csv(rows, f"{scratch}/export", num_files=2)
    stored = developer.ingest_developer_csv(spark, f"{scratch}/export", f"{scratch}/raw",
                                            schema=rows.schema)
    want = developer.ingest_developer_rows(rows)
    assert stored.count() == want.count() and stored.exceptAll(want).isEmpty()


def test_quarantine_keeps_every_line(spark, sf001, scratch):
    from surveyspark.plans import deliveries, health
    lines = health.health_lines(spark, sf001)
    deliveries.quarantine_lines(lines, f"{scratch}/sorted")
    kept = spark.read.parquet(f"{scratch}/sorted")
    columns = ["line_no", "source_file", "received_at", "line"]
    assert kept.count() == lines.count()
    assert lines.select(columns).exceptAll(kept.select(columns)).isEmpty()


def test_workspace_without_checkpoint_folder_is_in_the_warehouse():
    from types import SimpleNamespace

    from surveyspark.sources.tables import workspace_root
    named = []
    context = SimpleNamespace(getCheckpointDir=lambda: named[-1] if named else None,
                              setCheckpointDir=named.append)
    settings = {"spark.sql.warehouse.dir": "hdfs:/warehouse"}
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(
        get=lambda key, default=None: settings.get(key, default)))
    assert workspace_root(session).startswith("hdfs:/warehouse/") and named


def test_exports_with_other_column_orders_are_combined(spark, scratch):
    files = {"a.csv": 'country,age\nSpain,40\n"two\nlines ""here""",41\n',
             "b.csv": 'age,extra,country\r\n42,x, France \r\n7,"","Po,land"\r\n'}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = read_survey_csv(spark, scratch, "age long, country string, extra string", with_path=True)
    assert sorted((r.source_path[-5:], r.age, r.country, r.extra) for r in got.collect()) == [
        ("a.csv", 40, "Spain", None), ("a.csv", 41, 'two\nlines "here"', None),
        ("b.csv", 7, "Po,land", ""), ("b.csv", 42, " France ", "x")]
    with pytest.raises(ValueError, match="different headers"):
        read_survey_csv(spark, scratch)


def test_one_large_file_is_read_by_many_tasks(spark, sf001, scratch):
    from surveyspark.plans import developer
    rows = developer.developer_rows(spark, sf001)
    write_survey_csv(rows, scratch, num_files=1)
    settings = {"spark.sql.files.maxPartitionBytes": "30k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = read_survey_csv(spark, scratch, rows.schema)
        assert got.rdd.getNumPartitions() > 8
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
