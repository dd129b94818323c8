"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from surveyspark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, best):
    uses = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    with_terms = sum(bool(c) for _, c in uses)
    all_terms = sum(c.total() for _, c in uses)
    holders = Counter(t for _, c in uses for t in c)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for doc_id, c in uses:
            length = 10 + 90 * c.total() * with_terms // max(1, all_terms)
            score = sum(math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:best], 1):
            yield item, rank, doc_id, -score


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcde", k=draw.randint(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, range(300, 0, -1), k=draw.randint(1, 60))))
            for i in range(400)]
    copies = [(i, rows[3][1]) for i in range(400, 460)]  # ties beyond the best ten
    return [*rows, *copies, (500, None), (501, ""), (502, " ,;"), (503, "É ÉÉ Ab1"), (None, rows[3][1]),
            (504, rows[5][1] * 50), (505, rows[5][1]), (505, rows[5][1])]


@pytest.mark.parametrize("shard, lookup", [(8192, 500_000), (50, 500_000), (50, 3)])
def test_ranking_matches_brute_force(spark, texts, monkeypatch, shard, lookup):
    monkeypatch.setattr(search, "QUERY_TERMS", lookup)
    queries = [(1, texts[3][1]), (2, texts[5][1] + " É"), (2, "AB1"), (3, None), (4, "?"),
               (5, "absent"), (None, texts[9][1]), (6, texts[3][1])]
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, term string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search.rank_documents(docs, asked, shard_documents=shard).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(texts, queries, 10), key=str)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs, queries).isEmpty()
    assert search.rank_documents(queries.withColumnRenamed("item_id", "doc_id"),
                                 docs.withColumnRenamed("doc_id", "item_id")).isEmpty()
