"""Rank documents for many queries at once by pipelined term partitioning.

Terms belong to owners, the rarest terms to the first one. Queries travel in
bundles from owner to owner and carry a sparse score accumulator for each
document they have met. An owner adds the contributions of its terms and drops
documents that can no longer reach the best ones, whatever the later owners add.
After the last owner only the best documents of each query are left.

Documents are dealt into shards of bounded size, and a bundle visits every shard
on its own, so no task holds the accumulators of more than one shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.sources.tables import checkpointed, read_table

BEST = 10
SHARD_DOCUMENTS = 8192
BUNDLE_QUERIES = 256
# Share of the documents up to which a term belongs to the first, second, ... owner.
OWNER_SHARES = (1 / 64, 1 / 8, 1.0)
QUERY_TERMS = 500_000  # up to so many distinct query terms are looked up while documents are read
MOST_PER_WEIGHT = 1_000_000  # a contribution never exceeds the term's weight times this

# Separators become spaces, A-Z lower case; bytes of non-ASCII characters stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else
              b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters in ``text``, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class _Shard:
    """Term occurrences of some documents, collected until the shard is full."""

    def __init__(self) -> None:
        self.ids: list = []
        self.sizes: list[int] = []
        self.numbers: dict[bytes, int] = {}
        self.found: tuple[list[int], list[int], list[int]] = ([], [], [])  # term, document, uses

    def add(self, text: str | None, wanted: frozenset[bytes] | None) -> None:
        words = terms(text)
        uses = Counter(words)
        known = list(uses if wanted is None else wanted.intersection(uses))
        term, document, count = self.found
        term += [self.numbers.setdefault(t, len(self.numbers)) for t in known]
        document += [len(self.sizes)] * len(known)
        count += map(uses.__getitem__, known)
        self.sizes.append(len(words))

    def rows(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        """The documents in the order of their ids, then the occurrences of each term."""
        ids = pa.array(self.ids, id_type)
        order = pc.sort_indices(ids).to_numpy()
        place = np.empty(len(order), dtype="<u2")
        place[order] = np.arange(len(order))
        sizes = np.array(self.sizes, dtype="<i8")
        term, document, uses = (np.array(c, dtype=np.int64) for c in self.found)
        by_term = np.lexsort((place[document], term))
        cuts = np.cumsum(np.bincount(term, minlength=len(self.numbers)))[:-1]
        document, uses = document[by_term], uses[by_term]
        parts = [[a.tobytes() for a in np.split(values, cuts)] if self.numbers else []
                 for values in (place[document], uses.astype("<i4"), sizes[document].astype("<i4"))]
        n = len(self.numbers)
        listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(order))
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * (n + 1)), pa.array([None, *self.numbers], pa.binary()),
             *[pa.array([None, *p], pa.binary()) for p in parts],
             pa.concat_arrays([listed, pa.nulls(n, listed.type)]),
             pa.array([int(np.count_nonzero(sizes))] + [None] * n, pa.int64()),
             pa.array([int(sizes.sum())] + [None] * n, pa.int64())],
            names=["shard", "term", "places", "uses", "sizes", "doc_ids", "n_docs", "n_terms"])


def _index_batches(batches: Iterator[pa.RecordBatch], wanted: frozenset[bytes] | None,
                   most: int) -> Iterator[pa.RecordBatch]:
    number, shard = TaskContext.get().partitionId() << 33, _Shard()
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, most - len(shard.sizes))
            shard.ids += part.column(0).to_pylist()
            for text in part.column(1):
                shard.add(text.as_py(), wanted)
            start += part.num_rows
            if len(shard.sizes) == most:
                yield shard.rows(number, batch.schema.field(0).type)
                number, shard = number + 1, _Shard()
    if shard.sizes:
        yield shard.rows(number, batch.schema.field(0).type)


def index_terms(docs: DataFrame, wanted: frozenset[bytes] | None = None,
                shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Occurrences of the ``wanted`` terms (None: of all) by shard of documents.

    A row with a term has the ``places`` of its documents in the shard, its
    ``uses`` there and the ``sizes`` of these documents in terms, as packed
    numbers. One row without a term for each shard has its documents' ids in
    ascending order, how many of them have terms, and all their terms.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_index_batches, wanted=wanted, most=shard_documents),
        "shard long, term binary, places binary, uses binary, sizes binary, "
        f"doc_ids array<{id_type}>, n_docs long, n_terms long")


def _query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms(t))) for t in batch.column(1).to_pylist()]
        rows = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array([t for f in found for t in f],
                                                            pa.binary())],
            names=["item_id", "term"])


def _visit_owner(key: tuple, held: pa.Table, found: pa.Table, corpus: tuple[int, int],
                 best: int, last: bool, size: int) -> pa.Table:
    """Add one owner's contributions to the accumulators of a bundle in a shard."""
    documents, all_terms = corpus
    totals: dict[object, np.ndarray] = {}
    rest: dict[object, int] = {}  # what later owners can add at most
    for item, places, scores in zip(*(held[c].to_pylist() for c in ("item_id", "places",
                                                                    "scores"))):
        totals[item] = np.zeros(size, dtype=np.int64)
        totals[item][np.frombuffer(places, "<u2")] = np.frombuffer(scores, "<i8")
    for weight, items, *packed in zip(*(found[c].to_pylist() for c in (
            "weight", "items", "places", "uses", "sizes"))):
        places = np.frombuffer(packed[0], "<u2")
        uses, sizes = (np.frombuffer(p, "<i4").astype(np.int64) for p in packed[1:])
        length = 10 + 90 * sizes * documents // all_terms
        added = weight * (1_000_000_000 * uses // (1000 * uses + 8 * length))
        for item in items:
            if item["item_id"] not in totals:
                totals[item["item_id"]] = np.zeros(size, dtype=np.int64)
            totals[item["item_id"]][places] += added
            rest[item["item_id"]] = item["rest"]
    out: list[tuple] = []
    for item, scores in totals.items():
        places = np.flatnonzero(scores)
        if len(places) > best:
            if last:  # the earlier place, and so the smaller id, wins a tie
                places = np.sort(places[np.argsort(-scores[places], kind="stable")[:best]])
            elif item in rest:
                least = np.partition(scores[places], -best)[-best]
                places = places[scores[places] + rest[item] >= least]
        out.append((item, places.astype("<u2").tobytes(), scores[places].astype("<i8").tobytes()))
    columns = list(zip(*out)) if out else [[]] * 3
    n, shard, bundle = len(out), *key
    return pa.table([pa.array([shard.as_py()] * n, pa.int64()),
                     pa.array([bundle.as_py()] * n, pa.int32()),
                     pa.array(columns[0], held.schema.field("item_id").type),
                     *[pa.array(c, pa.binary()) for c in columns[1:]]],
                    names=["shard", "bundle", "item_id", "places", "scores"])


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [np.frombuffer(p, "<u2").astype(np.int32) for p in batch.column(2).to_pylist()]
        scores = [np.frombuffer(s, "<i8") for s in batch.column(3).to_pylist()]
        rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(p) for p in places]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows),
             *[pa.array(np.concatenate(c) if c else [], t)
               for c, t in ((places, pa.int32()), (scores, pa.int64()))]],
            names=["shard", "item_id", "place", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST,
                   shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """The ``best`` documents for each query: ``(item_id, rank, doc_id, score)``.

    ``queries(item_id, text)`` with equal ids are one query with the terms of
    all its rows; repeated rows of ``docs`` are documents of their own. Only
    scores above zero count, and equal scores rank by ascending ``doc_id``
    (missing ids last), so the result doesn't depend on how tables are stored.
    Null and empty texts have no terms: such documents are never found, such
    queries find nothing. Scores are whole numbers: the weight of a term falls
    with the number of documents that hold it, and its contribution rises with
    its uses and falls with the document's length.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    asked = checkpointed(queries.select("item_id", "text").mapInArrow(
        _query_batches, f"item_id {id_type}, term binary").distinct())
    names = asked.select("term").distinct().limit(QUERY_TERMS + 1).collect()
    # More terms than that are joined instead of looked up.
    wanted = frozenset(bytes(r.term) for r in names) if len(names) <= QUERY_TERMS else None
    index = checkpointed(index_terms(docs, wanted, shard_documents))
    corpus = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)),
                       F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    postings = index.where("term is not null")

    holders = postings.groupBy("term").agg((F.sum(F.octet_length("places")) / 2).alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * corpus[0] + 2) / (2 * F.col("holders") + 1)))
    owner = F.lit(len(OWNER_SHARES) - 1)
    for number in reversed(range(len(OWNER_SHARES) - 1)):
        owner = F.when(F.col("holders") <= OWNER_SHARES[number] * corpus[0], number).otherwise(owner)
    bundles = -(-max(1, asked.select("item_id").distinct().count()) // BUNDLE_QUERIES)
    later = Window.partitionBy("item_id").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    routes = checkpointed(
        asked.join(holders, "term").withColumns({"weight": weight, "owner": owner})
        .withColumn("rest", F.coalesce(F.sum("weight").over(later), F.lit(0)) * MOST_PER_WEIGHT)
        .withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))
        .groupBy("owner", "bundle", "term", "weight")
        .agg(F.collect_list(F.struct("item_id", "rest")).alias("items")))

    schema = f"shard long, bundle int, item_id {id_type}, places binary, scores binary"
    held = docs.sparkSession.createDataFrame([], schema)
    for number in range(len(OWNER_SHARES)):
        owned = postings.join(routes.where(F.col("owner") == number), "term").select(
            "shard", "bundle", "weight", "items", "places", "uses", "sizes")
        held = held.groupBy("shard", "bundle").cogroup(owned.groupBy("shard", "bundle")).applyInArrow(
            partial(_visit_owner, corpus=tuple(corpus), best=best,
                    last=number == len(OWNER_SHARES) - 1, size=shard_documents), schema)
    scored = held.select("shard", "item_id", "places", "scores").mapInArrow(
        _unpack_batches, f"shard long, item_id {id_type}, place int, score long")
    documents = index.where("term is null").select("shard", F.posexplode("doc_ids").alias(
        "place", "doc_id"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (scored.join(documents, ["shard", "place"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ``documents`` for each ``benchmark`` item."""
    return rank_documents(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
