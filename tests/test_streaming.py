"""Streaming jobs over files written by the test, with restarts between deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from surveyspark.streaming import developer_stream, health_stream, incremental
from surveyspark.streaming.sources import latest_snapshot, read_delivered, read_delivered_lines

import pytest

from surveyspark.sources.fixed_width import read_layout


@pytest.fixture(scope="module")
def layout(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "record_layout.parquet"))


def _line(fields, values: dict) -> str:
    chars = [" "] * 2100
    for f in fields:
        value = values.get(f.name, "1" * f.width)
        chars[f.start - 1:f.start - 1 + f.width] = value.ljust(f.width)[:f.width]
    return "".join(chars)


def _lines(spark, layout, first: int, n: int, received: str, state: str):
    """Made-up records: general health cycles 4, 5, blank, 1; odd rows interviewed in 2023."""
    fields = read_layout(layout)
    rows = []
    for i in range(n):
        values = {"state_code": state, "interview_month": "01", "interview_day": "01",
                  "interview_year": "2023" if i % 2 else "2022",
                  "general_health": "45 1"[i % 4], "smoking_status": "12"[i % 2]}
        rows.append((first + i, f"wk/{received}.dat",
                     dt.datetime.fromisoformat(received + "T12:00:00"), _line(fields, values)))
    return spark.createDataFrame(rows, "line_no long, source_file string, "
                                       "received_at timestamp, line string")


def _deliver(df, inbox):
    df.coalesce(1).write.mode("append").parquet(inbox)


def test_ingest_and_counts_survive_restarts(spark, scratch, layout):
    inbox = os.path.join(scratch, "inbox")
    waves = [_lines(spark, layout, 0, 30, "2023-03-05", "06"),
             _lines(spark, layout, 100, 20, "2023-03-12", "07"),
             _lines(spark, layout, 200, 25, "2024-02-04", "06")]
    for wave in waves:
        _deliver(wave, inbox)
        for _ in range(2):  # the second run after each delivery finds nothing new
            lines = read_delivered_lines(spark, inbox, 1)
            health_stream.start_health_ingest(lines, layout, f"{scratch}/raw", f"{scratch}/c1")
            lines = read_delivered_lines(spark, inbox, 1)
            health_stream.start_state_counts(lines, layout, f"{scratch}/counts", f"{scratch}/c2")
            lines = read_delivered_lines(spark, inbox, 1)
            health_stream.start_weekly_intake(lines, layout, f"{scratch}/weeks", f"{scratch}/c3")
    raw = spark.read.parquet(f"{scratch}/raw")
    assert raw.count() == 75 and raw.select("line_no").distinct().count() == 75
    counts = {r.state_code: r for r in latest_snapshot(spark, f"{scratch}/counts").collect()}
    # Each wave's general-health codes cycle 4, 5, ' ', 1: three known rows in four.
    assert counts["06"].total_respondents == 23 + 19 and counts["07"].total_respondents == 15
    weeks = latest_snapshot(spark, f"{scratch}/weeks").orderBy("window_start").collect()
    assert [w.n_lines for w in weeks] == [30, 20, 25]
    assert weeks[0].window_start == dt.datetime(2023, 3, 2)  # a Thursday, like 1970-01-01
    assert [w.n_late for w in weeks] == [15, 10, 25]


def test_incremental_load_adds_each_file_once(spark, scratch, layout):
    inbox = os.path.join(scratch, "inbox")
    _deliver(_lines(spark, layout, 0, 10, "2023-03-05", "06"), inbox)
    incremental.load_new_files(spark, inbox, layout, f"{scratch}/t", 1)
    _deliver(_lines(spark, layout, 50, 8, "2023-03-12", "07"), inbox)
    incremental.load_new_files(spark, inbox, layout, f"{scratch}/t", 1)
    incremental.load_new_files(spark, inbox, layout, f"{scratch}/t", 1)
    files = {r.source_file: r for r in incremental.loaded_files(spark, f"{scratch}/t").collect()}
    assert {k: (v.n_lines, v.n_fact_rows) for k, v in files.items()} == {
        "wk/2023-03-05.dat": (10, 10), "wk/2023-03-12.dat": (8, 8)}
    assert incremental.loaded_raw(spark, f"{scratch}/t").count() == 18
    assert incremental.loaded_fact(spark, f"{scratch}/t").count() == 18


def test_developer_dedupe_across_batches(spark, scratch):
    schema = "response_id long, employment string, country string, years_code_pro string"
    first = spark.createDataFrame([(1, "Employed ", "Peru", "Less than 1 year"),
                                   (2, None, None, "3")], schema)
    second = spark.createDataFrame([(1, "Employed", "Peru ", "0"), (2, None, "", "3"),
                                    (2, None, None, "3")], schema)
    inbox = os.path.join(scratch, "inbox")
    for wave in (first, second):
        _deliver(wave, inbox)
        rows = read_delivered(spark, inbox, first.schema, "parquet", 1)
        developer_stream.start_developer_dedupe(rows, f"{scratch}/clean", f"{scratch}/ck")
    out = [tuple(r) for r in spark.read.parquet(f"{scratch}/clean").collect()]
    assert len(out) == 3
    assert (1, "Employed", "Peru", "0") in out
    assert (2, None, "", "3") in out and (2, None, None, "3") in out
    assert spark.read.parquet(f"{scratch}/clean").where(F.col("response_id") == 1).count() == 1


def test_incremental_load_recovers_from_a_crash_inside_a_batch(spark, scratch, layout,
                                                              monkeypatch):
    import pytest as _pytest

    from surveyspark.plans import health as health_plans
    inbox = os.path.join(scratch, "inbox")
    _deliver(_lines(spark, layout, 0, 12, "2023-03-05", "06"), inbox)
    _deliver(_lines(spark, layout, 100, 9, "2023-03-12", "07"), inbox)
    real = health_plans.health_outcomes
    calls = {"n": 0}

    def failing_once(staged, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            # A simulated crash after this batch's raw rows are written.
            raise RuntimeError("simulated failure")
        return real(staged, *args, **kwargs)

    monkeypatch.setattr(incremental.health, "health_outcomes", failing_once)
    with _pytest.raises(Exception):
        incremental.load_new_files(spark, inbox, layout, f"{scratch}/t", 1)
    monkeypatch.setattr(incremental.health, "health_outcomes", real)
    incremental.load_new_files(spark, inbox, layout, f"{scratch}/t", 1)
    raw = incremental.loaded_raw(spark, f"{scratch}/t")
    assert raw.count() == 21 and raw.select("line_no").distinct().count() == 21
    assert incremental.loaded_fact(spark, f"{scratch}/t").count() == 21
    files = incremental.loaded_files(spark, f"{scratch}/t").collect()
    assert sorted((r.source_file, r.n_lines) for r in files) == [
        ("wk/2023-03-05.dat", 12), ("wk/2023-03-12.dat", 9)]


def test_old_files_and_repeated_deliveries(spark, scratch, layout):
    inbox = os.path.join(scratch, "inbox")
    first = _lines(spark, layout, 0, 12, "2023-03-05", "06")
    late = _lines(spark, layout, 100, 8, "2023-03-12", "07")
    for wave, days_old in ((first, 0), (late, 30), (first, 0)):
        before = set(os.listdir(inbox)) if os.path.exists(inbox) else set()
        _deliver(wave, inbox)
        for name in set(os.listdir(inbox)) - before:
            path = os.path.join(inbox, name)
            stamp = os.stat(path).st_mtime - days_old * 86400
            os.utime(path, (stamp, stamp))
        incremental.load_new_files(spark, inbox, layout, f"{scratch}/loads")
    assert incremental.loaded_raw(spark, f"{scratch}/loads").count() == 20
    assert incremental.loaded_files(spark, f"{scratch}/loads").count() == 2
    health_stream.start_health_ingest(read_delivered_lines(spark, inbox), layout,
                                      f"{scratch}/raw", f"{scratch}/c")
    assert spark.read.parquet(f"{scratch}/raw").select("line_no").distinct().count() == 20


def test_a_source_file_may_arrive_in_several_parts(spark, scratch, layout):
    inbox = os.path.join(scratch, "inbox")
    whole = _lines(spark, layout, 0, 12, "2023-03-05", "06")
    for part in (whole.where("line_no < 5"), whole.where("line_no >= 3")):
        _deliver(part, inbox)
        incremental.load_new_files(spark, inbox, layout, f"{scratch}/loads")
    raw = incremental.loaded_raw(spark, f"{scratch}/loads")
    assert sorted(r.line_no for r in raw.collect()) == list(range(12))
    assert [(r.n_lines, r.n_fact_rows) for r in
            incremental.loaded_files(spark, f"{scratch}/loads").collect()] == [(12, 12)]
