"""Pack tokenised documents into fixed-size training sequences with little padding.

Every task packs the documents it reads, online and without a shuffle, by the
sum-of-squares rule: a level array counts the open sequences of each fill
level, and a document goes to the level that leaves the sum of the squared
counts smallest. That keeps all levels in stock, so later documents find a
sequence they fill exactly.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before merging byte pairs.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

PIECE_SCHEMA = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
                "ids binary")


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


class SequencePacker:
    """Fills sequences of ``size`` tokens; pieces are ``(tag, start, ids, total)``.

    Closed sequences are returned as lists of pieces. Only open sequences stay
    in memory, and the rule keeps their number small.
    """

    def __init__(self, size: int):
        self.size = size
        self.level = np.zeros(size + 1, dtype=np.int64)  # open sequences by fill level
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)

    def add(self, tag: object, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place one document: whole sequences first, then its rest by sum of squares."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [(tag, start, ids[start:start + self.size], len(ids))]
        if whole < len(ids):
            yield from self._place((tag, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> Iterator[list[tuple]]:
        need, level, size = len(piece[2]), self.level, self.size
        # Change of the sum of squares when a sequence moves from fill h to h + need.
        change = 2 * level[need:] + 1
        change[-1] = 0  # a full sequence is closed and no longer counts
        change[1:] -= np.where(level[1:size - need + 1] > 0,
                               2 * level[1:size - need + 1] - 1, -(1 << 40))
        fill = int(np.argmin(change))
        sequence = self.open[fill].pop() if fill else []
        level[fill] -= fill > 0
        sequence.append(piece)
        if fill + need == size:
            yield sequence
        else:
            level[fill + need] += 1
            self.open[fill + need].append(sequence)

    def close(self) -> Iterator[list[tuple]]:
        """Top up the fullest open sequences from the emptiest ones, cutting documents.

        At most one sequence stays partly filled.
        """
        left = [s for fill in sorted(self.open, reverse=True) for s in self.open[fill]]
        self.open.clear()
        self.level[:] = 0
        spare: list[tuple] = []
        while left or spare:
            sequence = left.pop(0) if left else []
            room = self.size - sum(len(p[2]) for p in sequence)
            while room and (spare or left):
                if not spare:
                    spare = left.pop()
                tag, start, ids, total = spare.pop()
                sequence.append((tag, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((tag, start + room, ids[room:], total))
                room -= min(room, len(ids))
            yield sequence


def _pack_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes, size: int
                  ) -> Iterator[pa.RecordBatch]:
    encoding, packer = _encoding(vocabulary), SequencePacker(size)
    number = TaskContext.get().partitionId() << 40
    id_type: pa.DataType = pa.int64()

    def rows(sequences: Iterator[list[tuple]], into: list[tuple]) -> None:
        nonlocal number
        for sequence in sequences:
            offset = 0
            for tag, start, ids, total in sequence:
                into.append((tag, start, len(ids), total, number, offset, ids.tobytes()))
                offset += len(ids)
            number += 1

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces)) if pieces else [[]] * 7
        types = [id_type, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    for batch in batches:
        id_type = batch.schema.field(0).type
        pieces: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoding.encode_ordinary(text.as_py() or "")
            ids.append(END_OF_DOCUMENT)
            rows(packer.add(doc_id, np.array(ids, dtype="<u4")), pieces)
            if len(pieces) >= 4096:
                yield table(pieces)
                pieces = []
        yield table(pieces)
    pieces = []
    rows(packer.close(), pieces)
    yield table(pieces)


def pack_documents(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ``docs`` into pieces laid out in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length``
    in its document, the document's ``doc_tokens`` with the closing token, the
    piece's ``sequence_id`` and ``offset`` there, and its token ``ids`` as
    little-endian unsigned 32-bit integers. Every token lies in exactly one
    piece. Null texts count as empty and give the closing token alone;
    repeated rows are packed each on their own; an empty table gives no rows.
    Each input partition leaves at most one sequence partly filled.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_pack_batches, vocabulary=vocabulary, size=size),
                           f"doc_id {id_type}, {PIECE_SCHEMA}")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file's content; tasks get it with their code, not from a local path."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as file:
        return file.read()


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of each piece's ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents``; pieces with the checksum of their ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary())
    return with_checksum(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                        "sequence_id", "offset")
