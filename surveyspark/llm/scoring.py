"""Score documents with a subword-lattice language model learned from the corpus.

A word's probability sums over all ways to segment it: as a whole word the
training documents have, and as every sequence of pieces of an existing
subword vocabulary. Piece weights come from how that vocabulary splits the
distinct training words, and a forward recursion in log space adds up the
segmentations. Each distinct word is scored once for the whole corpus.

Documents of one language share words and spellings, so each group of training
documents has weights of its own beside those of the whole corpus. A text's
probability sums over these models; its own group isn't used.

Documents look up the most frequent words in a table of bounded size; the
remaining words, none of which is common, are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.frequent import least_uses
from surveyspark.llm.lattice import PieceLattice
from surveyspark.sources.tables import checkpointed, read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"  # marks a piece that begins a word
FREQUENT_WORDS = 200_000  # most words in the table that every task holds
TABLE_VALUES = 2_000_000  # most numbers in it; more models leave room for fewer words
_FLUSH_WORDS = 500_000


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word by model number of its documents, below zero if held out."""
    counts: dict[int, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for model, words in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64()),
                 pa.array([model] * len(words), pa.int32())], names=["word", "uses", "model"])
        counts.clear()

    for batch in batches:
        for text, model in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[model].update(_tokens(text))
            if sum(map(len, counts.values())) > _FLUSH_WORDS:
                yield from flush()
    yield from flush()


def _by_model(column: pa.ListArray) -> np.ndarray:
    """Counts of each word in the training texts of each model."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _piece_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes
                   ) -> Iterator[pa.RecordBatch]:
    """How often each piece occurs in the distinct words, as the vocabulary splits them."""
    splitter = _vocabulary(vocabulary)
    size = splitter.get_piece_size()
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(size, dtype=np.int64))
    for batch in batches:
        words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
        splits = splitter.encode(words, num_threads=1)
        ids = np.array([i for split in splits for i in split], dtype=np.int64)
        known = np.repeat(_by_model(batch.column(1)) > 0, [len(s) for s in splits], axis=0)
        for model in range(known.shape[1]):
            totals[model] += np.bincount(ids[known[:, model]], minlength=size)
    for model, uses in totals.items():
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model] * len(used), pa.int32()), pa.array(used), pa.array(uses[used])],
            names=["model", "piece", "uses"])


def weighted_pieces(vocabulary: bytes, uses: np.ndarray) -> PieceLattice:
    """Weights from use counts (pieces x models); half a use is added to every piece."""
    splitter = _vocabulary(vocabulary)
    ids = [i for i in range(splitter.get_piece_size())
           if not (splitter.is_control(i) or splitter.is_unknown(i))]
    weights = np.log((uses[ids] + 0.5) / (uses[ids] + 0.5).sum(axis=0))
    # Any character can be spelt by its bytes.
    pieces = [bytes([int(splitter.id_to_piece(i)[3:5], 16)]) if splitter.is_byte(i)
              else splitter.id_to_piece(i).encode() for i in ids]
    within = [WORD_START not in splitter.id_to_piece(i)[1:] for i in ids]
    return PieceLattice([p for p, w in zip(pieces, within) if w], weights[within])


def _word_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes, piece_uses: np.ndarray,
                  corpus: dict) -> Iterator[pa.RecordBatch]:
    """Log10 probabilities of each word: smoothed counts alone, and each model."""
    pieces, start = weighted_pieces(vocabulary, piece_uses), WORD_START.encode()
    tokens = corpus["tokens"]
    for batch in batches:
        if not batch.num_rows:
            continue
        counts = _by_model(batch.column("trained"))
        base = np.log10((counts[:, 0] + 0.5) / (tokens[0] + 0.5 * (corpus["distinct"] + 1)))
        split = pieces.log_probabilities([start + w for w in batch.column("word").to_pylist()])
        whole = np.maximum(counts - corpus["discount"], 0) / (tokens + 1)
        with np.errstate(divide="ignore"):
            scores = np.logaddexp(np.log(whole), np.log(corpus["backoff"]) + split) / math.log(10)
        yield pa.RecordBatch.from_arrays(
            [batch.column("word"), batch.column("uses"), pa.array(counts[:, 0]), pa.array(base),
             *[pa.array(s) for s in scores.T]],
            names=["word", "uses", "trained", "base", *_scores(len(tokens))])


def _scores(models: int) -> list[str]:
    return [f"score_{k}" for k in range(models)]


def _score_batches(batches: Iterator[pa.RecordBatch], words: list[bytes], values: np.ndarray
                   ) -> Iterator[pa.RecordBatch]:
    """A row of sums over frequent words for each document, and a row for each other word.

    ``values`` has for each frequent word whether it is known, its base and its scores.
    """
    place = {word: i for i, word in enumerate(words)}
    values = np.vstack([values, np.zeros(values.shape[1])])
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        size = batch.num_rows
        numbers = np.arange(number, number + size)
        sizes, sums = np.zeros(size, dtype=np.int64), np.zeros((size, values.shape[1]))
        rest_words: list[bytes] = []
        rest_uses: list[int] = []
        rest_of: list[int] = []
        for row, text in enumerate(batch.column(2).to_pylist()):
            tokens = _tokens(text)
            at = np.array([place.get(t, -1) for t in tokens], dtype=np.int64)
            sizes[row], sums[row] = len(tokens), values[at].sum(axis=0)
            others = Counter([tokens[i] for i in np.flatnonzero(at < 0).tolist()])
            rest_words += others
            rest_uses += others.values()
            rest_of += [number + row] * len(others)
        more = len(rest_words)
        # A key with a space in it is no word; each document's own row stands alone.
        keys = [b" %d" % n for n in numbers.tolist()]

        def padded(values: pa.Array) -> pa.Array:
            return pa.concat_arrays([values, pa.nulls(more, values.type)])

        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([numbers, np.array(rest_of, dtype=np.int64)])),
             pa.array(keys + rest_words, pa.binary()),
             pa.concat_arrays([pa.nulls(size, pa.int64()), pa.array(rest_uses, pa.int64())]),
             padded(batch.column(0)), padded(batch.column(1)), padded(pa.array(sizes)),
             padded(pa.array(sums[:, 0].astype(np.int64))),
             *[padded(pa.array(s)) for s in sums[:, 1:].T]],
            names=["document_no", "word", "uses", "doc_id", "held_out", "n_tokens", "n_known",
                   "base_sum", *[f"{s}_sum" for s in _scores(values.shape[1] - 2)]])
        number += size


def _model_numbers(docs: DataFrame, held_out: Column, group: Column) -> tuple[Column, int]:
    """Number of each document's group, 0 if it has none, -1 if held out; and the models."""
    group = group.cast("string")
    names = [r.name for r in docs.where(~held_out & group.isNotNull())
             .groupBy(group.alias("name")).count().orderBy(F.desc("count"), "name").collect()]
    place = (F.coalesce(F.array_position(F.array(*map(F.lit, names)), group), F.lit(0))
             if names else F.lit(0))
    return F.when(held_out, -1).otherwise(place).cast("int"), len(names) + 1


def word_model(docs: DataFrame, held_out: Column, group: Column, vocabulary: bytes
               ) -> tuple[DataFrame, dict]:
    """Learn from the documents not held out.

    Returns every distinct word of the corpus with its log10 probabilities,
    ``(word, uses, trained, base, score_0, ...)``, and the corpus totals. Model
    0 learns from all training documents, each other from one group.
    """
    number, models = _model_numbers(docs, held_out, group)
    rows = docs.select("text", number.alias("model"))

    def of_model(k: int) -> Column:
        return F.col("model") == k if k else F.col("model") >= 0

    def per_model(value) -> Column:
        return F.array(*[value(k) for k in range(models)])

    counts = checkpointed(
        rows.mapInArrow(_count_batches, "word binary, uses long, model int").groupBy("word")
        .agg(F.sum("uses").alias("uses"),
             per_model(lambda k: F.sum(F.when(of_model(k), F.col("uses")).otherwise(0)))
             .alias("trained")))
    found = counts.agg(
        per_model(lambda k: F.count_if(F.col("trained")[k] > 0)).alias("words"),
        per_model(lambda k: F.coalesce(F.sum(F.col("trained")[k]), F.lit(0))).alias("tokens"),
        per_model(lambda k: F.count_if(F.col("trained")[k] == 1)).alias("once"),
        per_model(lambda k: F.count_if(F.col("trained")[k] == 2)).alias("twice")).first()
    words, tokens, once, twice = (np.array(c, dtype=np.float64) for c in found)
    ends = np.array(rows.agg(per_model(lambda k: F.count_if(of_model(k)))).first()[0])
    tokens += ends
    # Absolute discounting: what seen words give up goes to the piece sequences.
    discount = (once + 0.5) / (once + 2 * twice + 1)
    corpus = {"tokens": tokens, "distinct": int(words[0]) + int(ends[0] > 0), "ends": ends,
              "discount": discount, "backoff": (discount * words + 0.5) / (tokens + 1)}
    uses = np.zeros((_vocabulary(vocabulary).get_piece_size(), models))
    for row in (counts.where(F.col("trained")[0] > 0).select("word", "trained")
                .mapInArrow(partial(_piece_batches, vocabulary=vocabulary),
                            "model int, piece long, uses long")
                .groupBy("model", "piece").agg(F.sum("uses").alias("uses")).collect()):
        uses[row.piece, row.model] = row.uses
    scores = "".join(f", {s} double" for s in _scores(models))
    return checkpointed(counts.mapInArrow(
        partial(_word_batches, vocabulary=vocabulary, piece_uses=uses, corpus=corpus),
        f"word binary, uses long, trained long, base double{scores}")), corpus


def score_documents(docs: DataFrame, held_out: Column, vocabulary: bytes,
                    group: Column | None = None, frequent_words: int = FREQUENT_WORDS
                    ) -> DataFrame:
    """Log10 probability of each whole text under the lattice model.

    Returns one row per row of ``docs``: ``(doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score)``. Tokens are lower-cased words
    and one end of text; ``n_known`` counts those that training text has, and
    ``base_score`` uses smoothed word counts alone. Null and empty texts have
    the end token only. Without training documents all words are scored by
    equally likely pieces. ``group`` (a language, say) tells which training
    documents share a model; documents without one count in the common model
    alone. Every group has its model, so work grows with the number of groups.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    group = F.lit(None) if group is None else group
    words, corpus = word_model(docs, held_out, group, vocabulary)
    scores = _scores(len(corpus["ends"]))
    least = least_uses(words, min(frequent_words, TABLE_VALUES // (len(scores) + 2)))
    frequent = words.where(F.col("uses") >= least).toPandas()
    known = (frequent["trained"] > 0).to_numpy(dtype=np.float64)
    table = np.column_stack([known, frequent[["base", *scores]].to_numpy(dtype=np.float64)])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sums = "".join(f", {s}_sum double" for s in scores)
    scored = docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        partial(_score_batches, words=frequent["word"].map(bytes).tolist(), values=table),
        f"document_no long, word binary, uses long, doc_id {id_type}, held_out boolean, "
        f"n_tokens long, n_known long, base_sum double{sums}")
    others = words.where(F.col("uses") < least).select("word", "trained", "base", *scores)
    joined = scored.join(others, "word", "left")
    tokens, ends = corpus["tokens"], corpus["ends"]
    end_base = math.log10((ends[0] + 0.5) / (tokens[0] + 0.5 * (corpus["distinct"] + 1)))
    end_scores = np.log10((ends + 0.5) / (tokens + 1)).tolist()

    def total(own: str, each: Column, end: float) -> Column:
        return F.sum(F.coalesce(own, F.col("uses") * each)) + F.lit(end)

    # The common model has half the weight, the others share the rest by their documents.
    shares = np.maximum(ends, [1] + [0] * (len(ends) - 1)) / max(1, ends.sum())
    by_model = F.array(*[total(f"{s}_sum", F.col(s), end + math.log10(share))
                         for s, end, share in zip(scores, end_scores, shares.tolist())])
    top = F.array_max("by_model")
    spread = F.aggregate(F.transform("by_model", lambda s: F.pow(F.lit(10.0), s - top)),
                         F.lit(0.0), lambda a, b: a + b)
    return joined.groupBy("document_no").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        (F.max("n_tokens") + 1).alias("n_tokens"),
        total("n_known", (F.col("trained") > 0).cast("long"), int(ends[0] > 0))
        .cast("long").alias("n_known"),
        F.lit(int(tokens[0])).cast("long").alias("train_tokens"),
        total("base_sum", F.col("base"), end_base).alias("base_score"),
        by_model.alias("by_model")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
        (top + F.log10(spread)).alias("score"))


def read_vocabulary(folder: str | None = None) -> bytes:
    """The subword vocabulary's file content; tasks get it with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, holding out a fifth of them by a checksum of the id."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(read_table(spark, data_dir, "documents"), fifth == 1,
                           read_vocabulary(), F.col("lang"))
