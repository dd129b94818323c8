"""Encode texts with a byte-level BPE vocabulary, and decode the token ids.

A word starts as single bytes, and the adjacent pair with the lowest rank is merged
until no pair has one. The frequent words of a sample of documents are encoded once
and looked up; any other word is encoded where it occurs, so the sample decides how
fast texts are encoded, never how.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.frequent import least_uses
from surveyspark.llm.packing import SPLIT_PATTERN, read_vocabulary
from surveyspark.sources.tables import checkpointed, read_table

SAMPLE_DOCUMENTS = 25_000  # about so many documents give the words that are encoded in advance
TABLE_WORDS = 300_000  # and at most so many of their words are
KEPT_WORDS = 20_000  # a task remembers the ids of so many other words
BLOCK_CHARS = 1 << 20
BATCH_ROWS = 256  # texts whose ids a Python worker holds at once

_SPLIT = regex.compile(SPLIT_PATTERN)


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Rank, which is also the id, of each token of a vocabulary file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in vocabulary.splitlines() if line)}


def split_words(text: str) -> Iterator[list[str]]:
    """The words of ``text`` as the vocabulary expects them, by blocks; they join to the text."""
    start, size = 0, BLOCK_CHARS
    while start < len(text):
        words = _SPLIT.findall(text, start, start + size)
        if start + size < len(text):  # the last word may go on after the block
            if len(words) == 1:
                size *= 2
                continue
            start -= len(words.pop())
        start, size = start + size, BLOCK_CHARS
        yield words


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word; the time grows little faster than its length."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # of the piece that starts at each byte; 0: merged away
    starts = list(range(-1, len(word)))  # of the piece that ends before each byte
    pairs = [(ranks[pair], at, at + 2) for at in range(len(word) - 1)
             if (pair := word[at:at + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, at, end = heappop(pairs)
        middle = ends[at]
        if not middle or middle == len(word) or ends[middle] != end:
            continue  # one of its pieces has been merged with another since
        ends[at], ends[middle], starts[end] = end, 0, at
        for first, last in ((starts[at], end), (at, ends[end] if end < len(word) else 0)):
            if first >= 0 and last and (rank := ranks.get(word[first:last])) is not None:
                heappush(pairs, (rank, first, last))
    return [ranks[word[at:end]] for at, end in enumerate(ends) if end]


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + size]`` one after another."""
    shift = starts - np.cumsum(sizes) + sizes
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class _WordTable(dict):
    """Numbers of known words; unknown ones get numbers below zero until ``forget``."""

    def __init__(self, encoded: pa.Table):
        super().__init__((word.as_py().decode("utf-8", "surrogatepass"), number)
                         for number, word in enumerate(encoded["word"]))
        self.unknown: list[str] = []
        sizes = pc.list_value_length(encoded["ids"]).to_numpy()
        self.sizes = np.append(sizes, 1).astype(np.int64)  # the last is for unknown words
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.append(pc.list_flatten(encoded["ids"]).to_numpy(), -1).astype(np.int32)

    def __missing__(self, word: str) -> int:
        self.unknown.append(word)
        self[word] = -len(self.unknown)
        return self[word]

    def forget(self) -> list[bytes]:
        words, self.unknown = self.unknown, []
        for word in words:
            del self[word]
        return [w.encode("utf-8", "surrogatepass") for w in words]

    def look_up(self, words: list[str]) -> np.ndarray:
        """Ids of the words; the number of an unknown word stands for its ids."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        ids = _gathered(self.ids, self.starts[np.maximum(numbers, -1)],
                        self.sizes[np.maximum(numbers, -1)])
        ids[ids < 0] = numbers[numbers < 0]
        return ids


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {w for text in batch.column(0).to_pylist() for part in split_words(text or "")
                 for w in part}
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.encode("utf-8", "surrogatepass") for w in found], pa.binary())],
            names=["word"])


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BATCH_ROWS`` at most."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _look_up_batches(batches: Iterator[pa.RecordBatch], words: pa.Table
                     ) -> Iterator[pa.RecordBatch]:
    """Ids of each text, with a list of the words that still have to be encoded."""
    table = _WordTable(words)
    for batch in _small_batches(batches):
        ids, rest = [], []
        for text in batch.column(1):
            ids.append(b"".join(table.look_up(w).tobytes() for w in split_words(text.as_py() or "")))
            rest.append(table.forget())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.binary()), pa.array(rest, pa.list_(pa.binary()))],
            names=["doc_id", "ids", "rest"])


def _decoded(ids: bytes | None, pieces: list[bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _encode_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]
                  ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [merged_ids(word, ranks) for word in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                         names=["word", "ids"])


def _fill_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], decoded: bool
                  ) -> Iterator[pa.RecordBatch]:
    """Encode the remaining words and put their ids in their places; decode all if ``decoded``."""
    encode, pieces = lru_cache(KEPT_WORDS)(partial(merged_ids, ranks=ranks)), _pieces(ranks)
    for batch in _small_batches(batches):
        filled = []
        for packed, rest in zip(batch.column(1).to_pylist(), batch.column(2)):
            ids = np.frombuffer(packed, dtype="<i4")
            if len(rest):
                more = [encode(word) for word in rest.values.to_pylist()]
                sizes = np.array([1] * len(ids) + [len(m) for m in more])
                starts = np.cumsum(sizes) - sizes
                at = np.where(ids < 0, len(ids) - 1 - ids, np.arange(len(ids)))
                more = np.fromiter(chain.from_iterable(more), np.int32)
                ids = _gathered(np.concatenate([ids, more]), starts[at], sizes[at])
            filled.append(ids.astype("<u4").tobytes())
        columns = [batch.column(0), pa.array(filled, pa.binary())]
        if decoded:
            columns.append(pa.array([_decoded(ids, pieces) for ids in filled], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][:len(columns)])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int],
                 sample_documents: int = SAMPLE_DOCUMENTS, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs``: token ids as little-endian unsigned 32-bit numbers.

    Every text is encoded whole, without special tokens; a null or empty text
    has no ids, and repeated rows are encoded each on their own. ``decoded``
    adds the bytes that the ids stand for.
    """
    rows = docs.select("doc_id", "text")
    share = min(1.0, sample_documents / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
                        < int(1_000_000 * share)).select("text")
    counts = checkpointed(sample.mapInArrow(_word_batches, "word binary").groupBy("word")
                          .agg(F.count("*").alias("uses")))
    words = counts.where(F.col("uses") >= least_uses(counts, TABLE_WORDS)).select(
        "word").mapInArrow(partial(_encode_words, ranks=ranks), "word binary, ids array<int>")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(partial(_look_up_batches, words=words.toArrow()),
                            f"doc_id {id_type}, ids binary, rest array<binary>")
    return found.mapInArrow(partial(_fill_batches, ranks=ranks, decoded=decoded),
                            f"doc_id {id_type}, ids binary" + ", decoded binary" * decoded)


def _pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return pieces


def _decode_batches(batches: Iterator[pa.RecordBatch], pieces: list[bytes]
                    ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_decoded(ids, pieces) for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         names=[*batch.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for in ``decoded``; null ids give none."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(partial(_decode_batches, pieces=_pieces(ranks)),
                              encoded.withColumn("decoded", F.lit(b"")).schema)


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all ``documents``; checksums of both results."""
    ranks = read_ranks(read_vocabulary())
    decoded = encode_texts(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
