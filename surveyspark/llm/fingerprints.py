"""Order-independent document fingerprints that can be edited in place.

A document is the multiset of its paragraphs. Each paragraph hashes to a wide
vector, and the fingerprint is the sum of the vectors modulo 2**32 in each
lane. Paragraph order does not matter, and a paragraph is inserted or deleted
by adding or subtracting its vector, without reading the rest of the text.

The first lanes are uniformly random and tell different texts apart. The
other lanes count hashed three-word phrases with random signs, so the angle
between two fingerprints estimates how much of their wording they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.arrays import sequence_hashes, span_hashes, word_spans
from surveyspark.sources.tables import read_table

IDENTITY_LANES = 32
LIKENESS_LANES = 256
PHRASE_WORDS = 3

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(b" \t\n\r\x0b\x0c")] = False


def paragraphs_vector(text: str) -> np.ndarray:
    """Sum of the vectors of the newline-separated paragraphs of ``text``."""
    data = text.encode("utf-8", "surrogatepass")
    total = np.zeros(IDENTITY_LANES + LIKENESS_LANES, dtype=np.uint32)
    for paragraph in data.split(b"\n"):
        digest = hashlib.shake_256(paragraph).digest(4 * IDENTITY_LANES)
        total[:IDENTITY_LANES] += np.frombuffer(digest, dtype="<u4")
    raw = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_spans(raw, _IN_WORD)
    if not len(starts):
        return total
    words = span_hashes(raw, starts, ends)
    paragraph_of = np.searchsorted(np.flatnonzero(raw == 10), starts)
    phrases = [words[:0]]
    if len(words) >= PHRASE_WORDS:
        whole = paragraph_of[PHRASE_WORDS - 1:] == paragraph_of[:len(words) - PHRASE_WORDS + 1]
        phrases.append(sequence_hashes(words, PHRASE_WORDS)[whole])
    # Paragraphs too short for a phrase count by their words.
    short = np.bincount(paragraph_of)[paragraph_of] < PHRASE_WORDS
    phrases.append(words[short])
    phrases_of = [paragraph_of[:0]]
    if len(words) >= PHRASE_WORDS:
        phrases_of.append(paragraph_of[PHRASE_WORDS - 1:][whole])
    phrases_of.append(paragraph_of[short])
    # A phrase counts once in a paragraph, so runs of one word don't drown the rest.
    hashed = np.concatenate(phrases)
    keys = hashed + np.concatenate(phrases_of).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = hashed[np.unique(keys, return_index=True)[1]]
    lanes = (hashed >> np.uint64(8)).astype(np.int64) % LIKENESS_LANES
    signs = (hashed & np.uint64(1)).astype(np.int64) * 2 - 1
    counts = np.bincount(lanes, weights=signs, minlength=LIKENESS_LANES).astype(np.int64)
    total[IDENTITY_LANES:] += counts.astype(np.uint32)
    return total


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common wording of two fingerprints, from 0 to 1."""
    if np.array_equal(a, b):
        return 1.0
    x = a[IDENTITY_LANES:].view(np.int32).astype(np.float64)
    y = b[IDENTITY_LANES:].view(np.int32).astype(np.float64)
    norm = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / norm))) if norm else 0.0


def as_text(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [as_text(paragraphs_vector(t or "")) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())],
                                         names=["doc_id", "fingerprint"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, fingerprint)`` per row of ``docs``; a null text counts as empty."""
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_fingerprint_batches, f"doc_id {id_type}, fingerprint string")


def with_followers(docs: DataFrame, ranges: int) -> DataFrame:
    """Lay documents out in descending id order, each range closed by its follower.

    Returns ``(part, guest, doc_id, text)`` in sorted partitions. Ids are cut
    into about ``ranges`` ranges at their quantiles; the first document of the
    next range (for the last range: of the first) is repeated at the end of
    each as a ``guest``. A task can then look one document ahead while it
    streams, and no task sees more than its own ranges.
    """
    rows = docs.select("doc_id", "text")
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.approxQuantile("doc_id", shares, 1 / (4 * ranges)))) if shares else []
    # Range 0 has the largest ids; missing ids come last.
    part = (F.when(F.col("doc_id").isNull(), F.lit(len(cuts) + 1))
            .otherwise(len(cuts) - F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]),
                                                   lambda c: c <= F.col("doc_id")))
                       if cuts else F.lit(0)))
    firsts = (rows.select("doc_id", part.alias("part")).groupBy("part")
              .agg(F.max("doc_id").alias("first_id")).orderBy("part").collect())
    numbers = [r.part for r in firsts]
    heads = docs.sparkSession.createDataFrame(
        [(r.first_id, numbers[i - 1]) for i, r in enumerate(firsts)],
        f"first_id {rows.schema['doc_id'].dataType.simpleString()}, before int")
    own = rows.select(part.alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    guests = (rows.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("first_id")))
              .select(F.col("before").alias("part"), F.lit(True).alias("guest"), "doc_id", "text"))
    return (own.unionByName(guests).repartitionByRange(ranges, "part")
            .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text"))


def _compare_batches(batches: Iterator[pa.RecordBatch], names: list[str]
                     ) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and its follower in one streaming pass."""
    held: tuple | None = None  # the document that waits for its follower
    for batch in batches:
        out: list[tuple] = []
        for part, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            if guest and (held is None or held[0] != part):
                continue  # a further copy of the guest that closed this range
            cut = len(text) - len(text) // 3
            start = text.rfind("\n", 0, cut) + 1  # the paragraphs before stay as they are
            kept = paragraphs_vector(text[:start - 1]) if start else np.uint32(0)
            own = kept + paragraphs_vector(text[start:])
            if held is not None:
                _, last_id, last, last_start, last_cut, last_kept, last_own = held
                tail = last[last_start:last_cut] + text[:len(last) // 3]
                edited = last_kept + paragraphs_vector(tail)
                sha = hashlib.sha256((last[:last_start] + tail).encode("utf-8", "surrogatepass"))
                out.append((last_id, len(last), sha.hexdigest(), as_text(last_own),
                            as_text(edited), likeness(last_own, edited), likeness(last_own, own)))
            held = None if guest else (part, doc_id, text, start, cut, kept, own)
        types = [batch.schema.field(2).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        columns = list(zip(*out)) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=names)


def compare_with_edits(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The edited copy replaces the last third of a text by as many characters
    from the start of the next document in descending id order (after the
    last: the first). Its fingerprint is updated, not recomputed: paragraphs
    before the edit keep their sum. Null texts count as empty; rows with equal
    ids follow each other in text order; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]
    return with_followers(docs, ranges).mapInArrow(partial(_compare_batches, names=names), schema)


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all ``documents`` and an edited copy of each."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(read_table(spark, data_dir, "documents"), ranges)
