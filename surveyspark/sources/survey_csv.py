"""Survey CSV exports: header, quoted fields spanning lines, doubled quotes.

``NA`` stays text (it means "no answer"); only an empty unquoted field is
NULL. Outer spaces are data and are kept on both read and write.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveyspark.functions.text import sanitize_name
from surveyspark.sources.csv_records import read_records
from surveyspark.sources.tables import checkpointed

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _read_options(options: Mapping[str, str] | None) -> dict[str, str]:
    # An empty unquoted field is handed over as ``nullValue`` and a quoted empty
    # field as ``""``; a NUL sentinel keeps the two apart (NULL and '').
    return {**CSV_OPTIONS, "nullValue": "\u0000", **(options or {})}


def _by_header(record: Column, header: str, schema: StructType, options: dict[str, str]) -> Column:
    """The fields of ``schema`` in a record of a file with this ``header``, by name."""
    names = next(csv.reader([header.removeprefix("\ufeff")]))
    if len(set(names)) < len(names):
        raise ValueError(f"repeated column names in the header {header!r}")
    places = [f"f{i}" for i in range(len(names))]
    kinds = {f.name: f.dataType.simpleString() for f in schema}
    parsed = F.from_csv(record, ", ".join(f"{place} {kinds.get(name, 'string')}" for place, name
                                          in zip(places, names)),
                        {k: v for k, v in options.items() if k != "header"})
    at = dict(zip(names, places))
    return F.struct(*[(parsed[at[f.name]] if f.name in at else F.lit(None)).cast(f.dataType)
                      .alias(f.name) for f in schema])


def read_survey_csv(spark: SparkSession, path: str | list[str],
                    schema: StructType | str | None = None,
                    options: Mapping[str, str] | None = None,
                    with_path: bool = False) -> DataFrame:
    """Read survey exports, matching columns by the header of each file.

    Files may order their columns differently and lack some: those are NULL.
    Large files are read by many tasks, records that span lines included.
    ``with_path`` adds the file of each row as ``source_path``. Without a
    ``schema`` types are inferred, which costs an extra pass, turns a numeric
    column holding ``NA`` into STRING, and needs the same header in all files.
    """
    options = _read_options(options)
    records = read_records(spark, path)
    firsts = checkpointed(records.where("is_first").select(
        "source_path", F.col("record").alias("header")))
    headers = [r.header for r in firsts.select("header").distinct().orderBy("header").collect()]
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is None:
        if len(headers) > 1:
            raise ValueError(f"files have different headers, so give a schema: {headers}")
        schema = spark.read.options(**options).option("inferSchema", "true").csv(path).schema
    rows = records.where("not is_first")
    if len(headers) > 1:
        rows = rows.join(firsts, "source_path")
    found = [_by_header(F.col("record"), h, schema, options) for h in headers]
    if len(headers) > 1:
        found = [F.when(F.col("header") == h, f) for h, f in zip(headers, found)]
    fields = F.coalesce(*found) if found else F.lit(None).cast(schema)
    rows = rows.select("source_path", fields.alias("fields"))
    return rows.select(*(["source_path"] if with_path else []),
                       *[F.col("fields")[f.name].alias(f.name) for f in schema])


def write_survey_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write rows as a survey-style export: header, quotes doubled, NULL as empty.

    Fields holding the delimiter, quotes, line breaks or outer spaces are quoted;
    an empty string is written as ``""`` so that it reads back as ``''``.
    """
    out = df if num_files is None else df.repartition(num_files)
    (out.write.mode("overwrite").options(**CSV_OPTIONS)
        .option("quoteAll", "false").option("emptyValue", '""')
        .csv(path))


def sanitized_columns(columns: list[str]) -> list[str]:
    """Sanitised header names; raises when two headers would collide."""
    seen: dict[str, str] = {}
    out = []
    for raw in columns:
        clean = sanitize_name(raw)
        if clean in seen:
            raise ValueError(
                f"headers {seen[clean]!r} and {raw!r} both sanitise to {clean!r}")
        seen[clean] = raw
        out.append(clean)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its sanitised form (see :func:`sanitized_columns`)."""
    return df.toDF(*sanitized_columns(df.columns))
