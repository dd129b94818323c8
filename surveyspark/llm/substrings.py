"""Remove long byte strings that occur more than once in the corpus.

Sorting all suffixes of a corpus would put equal strings side by side. Prefix-
free parsing gets that order from far less: a rolling hash picks trigger
positions, triggers cut texts into phrases, and a suffix is known by its phrase
and what follows. Here a trigger is the smallest rolling hash within reach, so
phrases stay short, equal strings contain the same trigger, and every string of
``length`` bytes belongs to exactly one phrase.

Strings are compared phrase by phrase. The dictionary holds each distinct phrase
with its right context, so a passage is looked at once however often it occurs:

1. a phrase whose context after the trigger is unique holds no repeated string;
2. phrases equal in their whole reach repeat entirely;
3. only phrases at the edge of a repeat are opened: their bytes are parsed again
   with a shorter reach, and in the end string by string.

Only equality up to ``length`` bytes matters, so the suffix order is taken from
hashes of the truncated suffixes.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.arrays import BLOCK_BYTES, rolling_hashes, span_hashes
from surveyspark.llm.skew import splittable_keys
from surveyspark.sources.tables import checkpointed, read_table

STRING_BYTES = 200
TRIGGER_BYTES = 16
REACHES = (96, 16, 1)  # a reach of one compares single strings
PACK_LEVEL = 3
_PLACE = np.uint64((1 << 21) - 1)  # low bits that carry a position within a block
_PHRASES = "document binary, part long, first long, last long, core long, whole long"


def phrases(raw: np.ndarray, bounds: np.ndarray, length: int, reach: int) -> Iterator[np.ndarray]:
    """Columns ``text, first, last, core, whole`` of the phrases of joined texts, by blocks.

    Text ``i`` lies between ``bounds[i]`` and ``bounds[i + 1]``. ``first`` to
    ``last`` are the starts in ``raw`` of the strings of ``length`` bytes whose
    first ``reach`` positions have the same trigger. ``core`` hashes the bytes
    after the trigger that all of them contain, ``whole`` everything they cover.
    """
    # Starts from which a string would leave its text form stretches of their own.
    limits = np.union1d(bounds, np.maximum(bounds[:-1], bounds[1:] - length + 1))
    for begin in range(0, len(raw) - length + 1, BLOCK_BYTES // 2):
        part = raw[begin:begin + BLOCK_BYTES // 2 + length - 1]
        starts = len(part) - length + 1
        hashes = rolling_hashes(part, TRIGGER_BYTES)[:starts + reach - 1]
        ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        # Minimum over each stretch of `reach` positions, from running minima of blocks.
        padded = np.full(-(-len(ranked) // reach) * reach, np.uint64(-1 & (1 << 64) - 1))
        padded[:len(ranked)] = ranked
        blocks = padded.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1:][:starts]
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
        trigger = (np.minimum(ahead, behind) & _PLACE).astype(np.int64)
        edge = np.diff(trigger, prepend=-1) != 0
        edge[limits[slice(*np.searchsorted(limits, (begin, begin + starts)))] - begin] = True
        first = np.flatnonzero(edge)
        last = np.append(first[1:] - 1, starts - 1)
        text = np.searchsorted(bounds, first + begin, side="right") - 1
        inside = first + begin + length <= bounds[np.minimum(text + 1, len(bounds) - 1)]
        first, last, text = first[inside], last[inside], text[inside]
        at = trigger[first]
        core = span_hashes(part, at, at + length - reach + 1)
        whole = span_hashes(part, first, last + length)
        yield np.stack([text, first + begin, last + begin, core.view(np.int64),
                        whole.view(np.int64)])


def _phrase_batches(batches: Iterator[pa.RecordBatch], length: int, reach: int
                    ) -> Iterator[pa.RecordBatch]:
    """Phrases of texts ``(document, part, text)`` that begin at byte ``part``."""
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds or bytes(8), np.int64)[texts.offset:][:len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        part = batch.column(1).to_numpy()
        for text, first, last, core, whole in phrases(raw, bounds, length, reach):
            shift = part[text] - bounds[text]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)),
                 *[pa.array(c) for c in (part[text], first + shift, last + shift, core, whole)]],
                names=["document", "part", "first", "last", "core", "whole"])


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, which is how they travel."""
    pack = zstandard.ZstdCompressor(level=PACK_LEVEL).compress
    for batch in batches:
        packed = [pack((t or "").encode("utf-8", "surrogatepass"))
                  for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                          pa.array(packed, pa.binary())],
                                         names=["document", "doc_id", "packed"])


def _open_batches(batches: Iterator[pa.RecordBatch], length: int,
                  read: Callable[[bytes], bytes]) -> Iterator[pa.RecordBatch]:
    """The bytes that the given phrases of each text cover, as texts of their own."""
    for batch in batches:
        rows: list[tuple] = []
        for document, part, stored, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data = read(stored)
            rows += [(document, s["first"], data[s["first"] - part:s["last"] - part + length])
                     for s in spans]
        columns = list(zip(*rows)) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.binary()))],
            names=["document", "part", "text"])


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the strings that start in the given spans out of each text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows: list[tuple] = []
        for packed, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = unpack(packed)
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            for span in spans or ():
                steps[span["first"]] += 1
                steps[span["last"] + length] -= 1
            kept = np.cumsum(steps)[:len(data)] == 0
            edges = np.diff(np.concatenate([[True], kept]).astype(np.int8))
            rows.append((len(data), int(np.count_nonzero(~kept)), int(np.count_nonzero(edges < 0)),
                         np.frombuffer(data, dtype=np.uint8)[kept].tobytes()))
        columns = list(zip(*rows)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, t) for c, t in
                                zip(columns, [*[pa.int64()] * 3, pa.binary()])]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _keys(rows: DataFrame, *columns: str) -> DataFrame:
    return splittable_keys(rows.select(*columns), *columns)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` from a checkpoint; shuffle files that only led to it are given back.

    Spark removes them when the driver collects its garbage, which may take
    long, and a pass needs about as much disk as the texts.
    """
    stored = checkpointed(rows)
    del rows
    gc.collect()  # Python's references keep plans alive in the driver's JVM
    stored.sparkSession.sparkContext._jvm.System.gc()
    return stored


def repeated_starts(texts: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """Spans ``(document, first, last)`` of starts of strings that occur again.

    ``texts(document, text)`` and ``packed(document, packed)`` have the UTF-8
    bytes plain and compressed: the first pass reads the plain ones where they
    lie, the compressed ones are shuffled.
    """
    part = F.lit(0).cast("long").alias("part")
    plain = texts.select("document", part, F.col("text").cast("binary"))
    stored = packed.select("document", part, F.col("packed").alias("text"))
    read: Callable[[bytes], bytes] = zstandard.decompress
    keys = ["document"]  # of a stored text
    place = F.struct("document", "first")
    spans: list[DataFrame] = []
    for reach in REACHES:
        found = plain.mapInArrow(partial(_phrase_batches, length=length, reach=reach), _PHRASES)
        shared = _keys(found.groupBy("core").count().where("count > 1"), "core")
        again = _stored(found.join(shared, "core"))
        dictionary = _stored(again.groupBy("core", "whole").agg(
            F.count("*").alias("uses"), F.min(place).alias("entry"),
            F.min_by(F.struct("part", "last"), place).alias("rest"))
            .select("core", "whole", "uses", "entry.*", "rest.*"))
        repeated = _keys(dictionary.where("uses > 1"), "core", "whole")
        spans.append(again.join(repeated, ["core", "whole"])
                     .select("document", "first", "last"))
        if reach == REACHES[-1]:
            break

        # One occurrence of each distinct phrase at an edge stands for all of them.
        edges = _keys(dictionary.groupBy("core").count().where("count > 1"), "core")
        opened = (dictionary.join(edges, "core").groupBy(*keys)
                  .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
        stored = plain = _stored(stored.join(opened, keys)
                              .select("document", "part", "text", "spans")
                              .mapInArrow(partial(_open_batches, length=length, read=read),
                                          "document binary, part long, text binary"))
        read, keys = bytes, ["document", "part"]
    return reduce(DataFrame.unionByName, spans)


def _packed(docs: DataFrame) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_pack_batches, f"document binary, doc_id {id_type}, packed binary")


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row of ``docs``:
    the size of its UTF-8 text, the bytes and maximal runs removed, and the
    remaining bytes. Strings do not cross documents, overlapping occurrences
    count, and all are judged on the input, so no copy survives. Null texts
    count as empty, and repeated rows are documents of their own. ``docs`` is
    read once for each pass; a document is known by a digest of its id and
    text, so it doesn't matter how a scan is split.
    """
    doc_id = F.col("doc_id").cast("string")
    id_text = F.concat_ws(":", F.coalesce(F.length(doc_id), F.lit(-1)), doc_id, "text")
    texts = docs.select(F.unhex(F.md5(id_text)).alias("document"), "doc_id",
                        F.coalesce("text", F.lit("")).alias("text"))
    packed = _packed(texts)
    spans = (repeated_starts(texts, packed, length).groupBy("document")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (packed.join(spans, "document", "left").select("doc_id", "packed", "spans")
            .mapInArrow(partial(_cut_batches, length=length),
                        f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, "
                        "kept binary"))


def remove_repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated strings from all ``documents``, with a checksum of what remains."""
    cut = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
