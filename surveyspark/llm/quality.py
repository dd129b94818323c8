"""Classify documents as fit for training by co-training two views.

One classifier sees what a document says and how it is written, the other only
its metadata. Over a few rounds each labels the unlabelled documents it is sure
of for the other. The two scores are then combined by a small model fitted on
labelled documents neither view was trained on, which also calibrates them.

The classifiers are linear over hashed features and are fitted on a bounded
sample; every document is then scored where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from surveyspark.llm.arrays import span_hashes, word_spans
from surveyspark.sources.tables import read_table

LABELLED_DOCUMENTS = 30_000  # about so many labelled documents are used to fit
UNLABELLED_DOCUMENTS = 10_000  # and so many unlabelled ones are exchanged between the views
CALIBRATION_SHARE = 5  # one labelled document in five combines and calibrates the views
ROUNDS = 2
SURE = 0.98  # probability from which a view labels a document for the other
DIMENSIONS = 1 << 20
EPOCHS, BATCH, RATE = 8, 128, 0.15
CAUTION = 1e-4  # slows the weights of rare features

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0"):ord("9") + 1] = _IN_WORD[ord("a"):ord("z") + 1] = _IN_WORD[0x80:] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
_SYMBOL = ~(_IN_WORD | _CAPITAL)
_SYMBOL[[9, 10, 13, 32]] = False


def _hashed(*names: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(n) % DIMENSIONS for n in names], dtype=np.int32)


def content_features(text: str) -> np.ndarray:
    """Places of the distinct words and of coarse style measures of a text."""
    data = text.encode("utf-8", "surrogatepass")
    raw, low = (np.frombuffer(b, dtype=np.uint8) for b in (data, data.lower()))
    words = span_hashes(low, *word_spans(low, _IN_WORD))
    distinct, size = np.unique(words), max(1, len(raw))
    style = _hashed(f"capitals {20 * np.count_nonzero(_CAPITAL[raw]) // size}",
                    f"symbols {40 * np.count_nonzero(_SYMBOL[raw]) // size}",
                    f"variety {10 * len(distinct) // max(1, len(words))}")
    return np.unique(np.concatenate([(distinct % np.uint64(DIMENSIONS)).astype(np.int32), style]))


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Places of source, language, both together, and the order of magnitude of the length."""
    return _hashed(f"source {source}", f"lang {lang}", f"source {source} lang {lang}",
                   f"length {(n_chars or 0).bit_length()}")


class LinearView:
    """Logistic regression over sets of feature places, fitted by adaptive gradient steps."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        self.weights = np.zeros(DIMENSIONS, dtype=np.float32)
        squares = np.full(DIMENSIONS, CAUTION, dtype=np.float32)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        order = np.random.default_rng(0)
        for _ in range(EPOCHS):
            shuffled = order.permutation(len(rows))
            for batch in np.split(shuffled, range(BATCH, len(rows), BATCH)):
                sizes = [len(rows[i]) for i in batch]
                places, at = np.unique(np.concatenate([rows[i] for i in batch]),
                                       return_inverse=True)
                error = labels[batch] - probability(self.odds([rows[i] for i in batch]))
                slope = np.bincount(at, weights=np.repeat(error, sizes)) / len(batch)
                squares[places] += slope ** 2
                self.weights[places] += RATE * slope / np.sqrt(squares[places])

    def odds(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() for r in rows], dtype=np.float64) + self.bias


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def combine_views(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and view weights of a logistic regression, by Newton steps."""
    inputs = np.column_stack([np.ones(len(odds)), odds])
    found = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = probability(inputs @ found)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(len(found))
        found += np.linalg.solve(curve, inputs.T @ (labels - p) - 1e-2 * found)
    return found


class QualityModel:
    """The two fitted views and how they combine."""

    def __init__(self, content: list[np.ndarray], metadata: list[np.ndarray],
                 labels: np.ndarray, apart: np.ndarray):
        """Co-train; ``labels`` are nan where unknown, ``apart`` marks rows for calibration."""
        views, unknown = (content, metadata), np.isnan(labels)
        trained, pool = np.flatnonzero(~unknown & ~apart), np.flatnonzero(unknown)
        taught = [np.full(len(labels), np.nan) for _ in views]
        for round_no in range(ROUNDS + 1):
            self.views = []
            for rows, extra in zip(views, taught):
                use = np.concatenate([trained, np.flatnonzero(~np.isnan(extra))])
                target = np.where(unknown, extra, labels)[use]
                self.views.append(LinearView([rows[i] for i in use], target))
            if round_no < ROUNDS:
                for view, rows, other in zip(self.views, views, reversed(taught)):
                    p = probability(view.odds([rows[i] for i in pool]))
                    other[pool] = np.where(np.maximum(p, 1 - p) >= SURE, np.round(p), np.nan)
        held = np.flatnonzero(~unknown & apart)
        self.combination = combine_views(self._odds(*([v[i] for i in held] for v in views)),
                                         labels[held])

    def _odds(self, content: list[np.ndarray], metadata: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([v.odds(r) for v, r in zip(self.views, (content, metadata))])

    def probability(self, content: list[np.ndarray], metadata: list[np.ndarray]) -> np.ndarray:
        return probability(self.combination[0]
                           + self._odds(content, metadata) @ self.combination[1:])


def _features(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    text, *metadata = (batch.column(c).to_pylist() for c in ("text", "source", "lang", "n_chars"))
    return [content_features(t or "") for t in text], [metadata_features(*m)
                                                       for m in zip(*metadata)]


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), batch.column("apart"),
             *[pa.array(view, pa.list_(pa.int32())) for view in _features(batch)]],
            names=["label", "apart", "content", "metadata"])


def _score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel
                   ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.probability(*_features(batch)) if batch.num_rows else np.empty(0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                         names=[*batch.schema.names, "probability"])


def _drawn(purpose: str, total: int, most: int) -> Column:
    """Whether a document is among about ``most`` of ``total``, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(purpose), "doc_id"), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, most / max(1, total)))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on ``labels(doc_id, label)`` and unlabelled rows; None without both classes."""
    labels = (labels.where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.min("label").cast("double").alias("label")))
    known = labels.where(_drawn("label", labels.count(), LABELLED_DOCUMENTS))
    rows = docs.select("doc_id", "text", "source", "lang", "n_chars")
    unlabelled = rows.select("doc_id").join(labels, "doc_id", "left_anti").count()
    pool = rows.where(_drawn("pool", unlabelled, UNLABELLED_DOCUMENTS))
    sample = (rows.join(F.broadcast(known), "doc_id")  # bounded by LABELLED_DOCUMENTS
              .unionByName(pool.join(labels, "doc_id", "left_anti"), allowMissingColumns=True))
    apart = F.pmod(F.xxhash64(F.lit("apart"), "doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    found = (sample.withColumn("apart", F.coalesce(apart, F.lit(False)))
             .mapInArrow(_feature_batches, "label double, apart boolean, content array<int>, "
                                           "metadata array<int>").toArrow())
    if not found.num_rows:
        return None
    target = found["label"].to_numpy().astype(np.float64)
    calibrates = found["apart"].to_numpy().astype(bool)
    for part in (~calibrates, calibrates):
        if len(set(target[part & ~np.isnan(target)])) < 2:
            return None
    content, metadata = ([row.values.to_numpy() for row in found[view]]
                         for view in ("content", "metadata"))
    return QualityModel(content, metadata, target, calibrates)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the ``probability`` that each is fit for training.

    Fitted on ``labels(doc_id, label)``; a column named ``probability`` is
    replaced. Missing texts and metadata count as empty, repeated labels of a
    document as the lower one. Where the labels lack one of the two classes,
    nothing can be learned and every probability is one.
    """
    model = fit_quality_model(docs, labels)
    docs = docs.drop("probability")
    if model is None:
        return docs.withColumn("probability", F.lit(1.0))
    schema = StructType([*docs.schema.fields, StructField("probability", DoubleType())])
    return docs.mapInArrow(partial(_score_batches, model=model), schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Fit for training: of good quality and not toxic."""
    fit = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.select("doc_id", fit.cast("double").alias("label"))


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` and say which are accepted."""
    scored = score_quality(read_table(spark, data_dir, "documents"),
                           training_labels(read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "probability", (F.col("probability") >= 0.5).alias("accepted"))
