"""Fixed-width records: read delivered text lines and cut fields by a layout.

A layout is a small table of ``(field_name, start_pos, width, cut_at_ingest)``
rows, 1-based and counted in characters. It describes the record format, not
the data, so it is read to the driver (with a size guard) and turned into one
``substring`` expression per field; the lines themselves never leave the
executors and cutting them is a narrow, code-generated projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.text import slice_field

# A record layout describes a file format; anything larger is not a layout.
MAX_LAYOUT_FIELDS = 10_000


@dataclass(frozen=True)
class LayoutField:
    name: str
    start: int
    width: int
    cut_at_ingest: bool = True


def read_layout(layout: DataFrame) -> list[LayoutField]:
    """Load a layout table as fields ordered by start position, then name."""
    rows = (layout.select("field_name", "start_pos", "width", "cut_at_ingest")
            .orderBy("start_pos", "field_name").limit(MAX_LAYOUT_FIELDS + 1).collect())
    if len(rows) > MAX_LAYOUT_FIELDS:
        raise ValueError(f"layout has more than {MAX_LAYOUT_FIELDS} fields")
    fields = [LayoutField(r.field_name, int(r.start_pos), int(r.width), bool(r.cut_at_ingest))
              for r in rows]
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"layout repeats a field name: {names}")
    return fields


def read_fixed_width_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files line by line as ``(source_file, line)``.

    Only ``\\n`` ends a line; a carriage return is part of the record.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("line")))


def cut_fields(lines: DataFrame, fields: list[LayoutField], line_col: str = "line",
               keep: tuple[str, ...] = (), only_cut_at_ingest: bool = True) -> DataFrame:
    """One column per layout field, named by the layout, plus the ``keep`` columns.

    Past the end of a line a field holds only the characters present, possibly
    ``''``; it is never NULL.
    """
    chosen = [f for f in fields if f.cut_at_ingest or not only_cut_at_ingest]
    return lines.select(*[F.col(k) for k in keep],
                        *[slice_field(line_col, f.start, f.width).alias(f.name) for f in chosen])


def cut_fields_long(lines: DataFrame, fields: list[LayoutField], key: str = "line_no",
                    line_col: str = "line") -> DataFrame:
    """Every field of the layout cut from every line, as ``(key, field_name, value)`` rows.

    A generator expression emits one row per field inside the same scan, so no
    join with the layout and no shuffle is needed.
    """
    pairs = F.array(*[F.struct(F.lit(f.name).alias("field_name"),
                               slice_field(line_col, f.start, f.width).alias("value"))
                      for f in fields])
    return (lines.select(F.col(key), F.inline(pairs))
            .select(key, "field_name", "value"))


def read_fixed_width(spark: SparkSession, path: str, layout: DataFrame,
                     keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Read delivered text files and cut the layout's ingest fields from every line."""
    return cut_fields(read_fixed_width_text(spark, path), read_layout(layout), keep=keep)
