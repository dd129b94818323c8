"""Streaming developer-survey cleaning with exactly-once distinct output.

Each record is cleaned as in the batch ingest, then deduplicated across the
whole stream on a SHA-256 fingerprint of all its cleaned values (NULL kept
distinct from the empty string). The state therefore holds 64
characters per distinct record rather than the record itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyspark.plans.developer import clean_developer_rows
from surveyspark.sources.survey_csv import sanitize_columns
from surveyspark.streaming.sources import run_available

FINGERPRINT = "_record_fp"


def record_fingerprint(columns: list[str]):
    """SHA-256 over the JSON of all values; NULL fields are omitted, '' is kept."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop records that the same partition has had, so few copies of one record are shuffled."""
    seen: set[str] = set()
    for batch in batches:
        fresh = []
        for key in batch.column(FINGERPRINT).to_pylist():
            fresh.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(fresh, pa.bool_()))


def distinct_clean_records(rows: DataFrame) -> DataFrame:
    """Cleaned, sanitised records, each distinct record emitted once per stream."""
    clean = sanitize_columns(clean_developer_rows(rows))
    keyed = clean.withColumn(FINGERPRINT, record_fingerprint(clean.columns))
    once = keyed.mapInArrow(_first_of_each, keyed.schema)
    return once.dropDuplicates([FINGERPRINT]).drop(FINGERPRINT)


def start_developer_dedupe(rows: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    out = distinct_clean_records(rows)
    return run_available(out.writeStream.format("parquet").outputMode("append"), checkpoint,
                         table_dir)
