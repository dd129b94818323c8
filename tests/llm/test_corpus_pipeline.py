"""Every filtering stage of the corpus pipeline on odd rows and on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(80))
ROWS = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, LONG, "en", "web", 600),
        (4, LONG, "en", "web", 600), (5, "another text\nof\nthree lines", None, "web", 27),
        (5, "another text\nof\nthree lines", None, "web", 27), (None, "no id here", "en", "web", 10)]
STAGES = dict(corpus_pipeline.STAGES[:4])


@pytest.fixture
def tables(spark, scratch):
    spark.createDataFrame([(7, LONG[:200])], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name, left", [
    ("quality classifier", [None, 1, 2, 3, 4, 5, 5]),  # without labels nothing is rejected
    ("line dedup", [None, 1, 2, 3, 4, 5, 5]),
    ("SimHash near-dedup", [None, 1, 3, 5]),
    ("benchmark decontamination", [None, 1, 2, 5, 5])])
def test_stages_keep_clean_rows_and_columns(spark, tables, name, left):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = STAGES[name](spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=lambda i: i or 0) == left
    assert STAGES[name](spark, docs.limit(0), tables).isEmpty()
