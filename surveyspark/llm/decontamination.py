"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words. A window can
only occur where its rarest three-word shingle occurs, so that one shingle is
the prefix to join on: shingles are ordered by how often the documents use
them, each window is filed under its rarest, and documents look up only those.
A candidate must have room for the window around the shingle, and is then
compared with the window word by word.

Documents are filtered by a bit table of fixed size before anything is
shuffled; the benchmark itself may have any size and is joined, not broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.arrays import sequence_hashes, span_hashes, word_spans
from surveyspark.sources.tables import checkpointed, read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATED_SHARE = 20  # a document is contaminated from one hit word in 20
TABLE_BITS = 1 << 22

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0"):ord("9") + 1] = _IN_WORD[ord("a"):ord("z") + 1] = _IN_WORD[0x80:] = True


def _words(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of a text with the starts, ends and hashes of its words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    raw = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_spans(raw, _IN_WORD)
    return data, starts, ends, span_hashes(raw, starts, ends)


def _join_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    return b" ".join(data[a:b] for a, b in zip(starts.tolist(), ends.tolist())).decode(
        "utf-8", "replace")


def _window_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every shingle of every window of the items."""
    for batch in batches:
        rows: list[tuple] = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data, starts, ends, words = _words(text)
            size = min(window, len(words))
            shingles = sequence_hashes(words, min(SHINGLE_WORDS, size)).view(np.int64).tolist()
            for first in range(len(words) - size + 1 if size else 0):
                passage = _join_words(data, starts[first:first + size], ends[first:first + size])
                for lead in range(size - min(SHINGLE_WORDS, size) + 1):
                    rows.append((item, passage, size, lead, shingles[first + lead]))
        types = [batch.schema.field(0).type, pa.string(), pa.int32(), pa.int32(), pa.int64()]
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["item_id", "passage", "size", "lead", "shingle"])


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """One bit for each residue of the shingle hashes; never more than ``TABLE_BITS``."""
    table = np.zeros(TABLE_BITS, dtype=bool)
    residues = shingles.select(F.pmod("shingle", F.lit(TABLE_BITS)).alias("bit")).distinct()
    table[residues.toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    return np.packbits(table)


def _found(words: np.ndarray, table: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the shingles of ``size`` words that the table may hold."""
    shingles = sequence_hashes(words, size)
    at = np.flatnonzero(table[(shingles & np.uint64(TABLE_BITS - 1)).astype(np.int64)])
    return at, shingles[at]


def _count_batches(batches: Iterator[pa.RecordBatch], packed: np.ndarray, sizes: list[int]
                   ) -> Iterator[pa.RecordBatch]:
    table = np.unpackbits(packed).view(bool)
    for batch in batches:
        found = [np.empty(0, np.uint64)]
        for text in batch.column(0).to_pylist():
            words = _words(text)[3]
            found += [_found(words, table, size)[1] for size in sizes]
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                         names=["shingle", "uses"])


def _candidate_batches(batches: Iterator[pa.RecordBatch], packed: np.ndarray, sizes: list[int],
                       window: int) -> Iterator[pa.RecordBatch]:
    """A row for each distinct context of a filed shingle; one without, if a text has none."""
    table = np.unpackbits(packed).view(bool)
    number = TaskContext.get().partitionId() << 33
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.string()]
    names = ["document_no", "n_words", "shingle", "positions", "before", "context"]
    for batch in batches:
        rows: list[tuple] = []
        ids: list[object] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data, starts, ends, words = _words(text)
            contexts: dict[tuple, list[int]] = defaultdict(list)
            for size in sizes:
                reach = window - size if size == SHINGLE_WORDS else 0
                at, shingles = _found(words, table, size)
                for p, shingle in zip(at.tolist(), shingles.view(np.int64).tolist()):
                    a = max(0, p - reach)
                    b = p + size + reach
                    context = _join_words(data, starts[a:b], ends[a:b])
                    contexts[shingle, p - a, context].append(p)
            rows += [(number, len(words), shingle, positions, before, context)
                     for (shingle, before, context), positions in contexts.items()]
            if not contexts:
                rows.append((number, len(words), None, None, None, None))
            ids += [doc_id] * max(1, len(contexts))
            number += 1
        columns = list(zip(*rows)) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field(0).type),
             *[pa.array(c, t) for c, t in zip(columns, types)]], names=["doc_id", *names])


def file_windows(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Distinct windows ``(shingle, lead, size, passage, items)``, each under its rarest shingle."""
    id_type = items.schema["item_id"].dataType.simpleString()
    every = checkpointed(items.select("item_id", "text").mapInArrow(
        partial(_window_batches, window=window),
        f"item_id {id_type}, passage string, size int, lead int, shingle long"))
    sizes = _shingle_sizes(every)
    uses = (docs.select("text").mapInArrow(
        partial(_count_batches, packed=_bit_table(every), sizes=sizes), "shingle long, uses long")
        .groupBy("shingle").agg(F.sum("uses").alias("uses")))
    ordered = every.join(uses, "shingle", "left").groupBy("passage", "size").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "lead"))
        .alias("rarest"), F.collect_set("item_id").alias("items"))
    return checkpointed(ordered.select("rarest.shingle", "rarest.lead", "size", "passage", "items"))


def _shingle_sizes(windows: DataFrame) -> list[int]:
    sizes = windows.select(F.least("size", F.lit(SHINGLE_WORDS)).alias("size")).distinct()
    return sorted(r.size for r in sizes.collect())


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items hit.

    Returns ``(doc_id, n_words, n_hit, items, contaminated)``. Words are runs
    of digits, lower-cased letters and non-ASCII characters. An item shorter
    than a window is one window; an item or text that is null or has no words
    matches nothing. Repeated items count once, an item without an id marks
    words but is not listed, and repeated documents each get their row.
    """
    filed = file_windows(docs, items, window)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    candidates = docs.select("doc_id", "text").mapInArrow(
        partial(_candidate_batches, packed=_bit_table(filed), sizes=_shingle_sizes(filed),
                window=window),
        f"doc_id {id_type}, document_no long, n_words long, shingle long, "
        "positions array<long>, before int, context string")
    # Rows without a candidate get keys of their own, so they don't meet in one task.
    candidates = candidates.withColumn("shingle",
                                       F.coalesce("shingle", F.xxhash64("document_no")))
    here = F.slice(F.split("context", " "), F.col("before") - F.col("lead") + 1, F.col("size"))
    found = ((candidates["shingle"] == filed["shingle"]) & (F.col("before") >= F.col("lead"))
             & (F.array_join(here, " ") == F.col("passage")))
    matched = candidates.join(filed, found, "left").select(
        "document_no", "doc_id", "n_words", "items",
        F.transform("positions", lambda p: F.when(F.col("size").isNotNull(), F.struct(
            (p - F.col("lead")).alias("start"),
            (p - F.col("lead") + F.col("size")).alias("end")))).alias("spans"))
    spans = F.array_compact(F.flatten(F.collect_list("spans")))
    documents = matched.groupBy("document_no").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(spans).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate("spans", nothing, lambda so_far, s: F.struct(
        (so_far["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], so_far["end"])))
        .alias("hit"), F.greatest(s["end"], so_far["end"]).alias("end")))["hit"]
    return documents.select("doc_id", "n_words", n_hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0)
        & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))


def find_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all ``documents`` against all ``benchmark`` items."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), "contaminated")
