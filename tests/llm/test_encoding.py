"""Byte-level encoding against the reference encoder of the same vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from surveyspark.llm import encoding, packing


@pytest.fixture(scope="module")
def ranks():
    return encoding.read_ranks(packing.read_vocabulary())


TEXTS = [None, "", " ", "plain words, it's 123", "<|endoftext|> is text", "é 漢字かな 👍🏽 x",
         "a" * 300 + " " * 100 + "x", "tab\tand\n\n  lines  ", "\x00\x1c\x85 odd", "漢字交じり文" * 40,
         "repeated row", "repeated row", "unheardofword " * 20]


@pytest.mark.parametrize("sample, block", [(0, 1 << 20), (1000, 1 << 20), (0, 7)])
def test_ids_match_and_decode(spark, ranks, monkeypatch, sample, block):
    tiktoken = pytest.importorskip("tiktoken")
    monkeypatch.setattr(encoding, "BLOCK_CHARS", block)
    encoder = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encoding.decode_ids(
        encoding.encode_texts(docs, ranks, sample), ranks).collect()}
    once = encoding.encode_texts(docs, ranks, sample, decoded=True)
    assert {(r.doc_id, bytes(r.decoded)) for r in once.collect()} == {
        (i, bytes(r.decoded)) for i, r in got.items()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == encoder.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")


def test_blocks_split_like_the_whole_text(monkeypatch):
    text = "it's  a long   text, with\n\n runs      of 12345 spaces 漢字" * 3
    whole = [w for part in encoding.split_words(text) for w in part]
    for size in range(1, 40):
        monkeypatch.setattr(encoding, "BLOCK_CHARS", size)
        assert [w for part in encoding.split_words(text) for w in part] == whole


def test_an_empty_table_has_no_rows(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encoding.decode_ids(encoding.encode_texts(docs, ranks), ranks).isEmpty()


def test_large_batches_are_worked_on_in_small_parts(ranks, monkeypatch):
    monkeypatch.setattr(encoding, "BATCH_ROWS", 3)
    words = pa.table({"word": pa.array([b"a"], pa.binary()),
                      "ids": pa.array([[7]], pa.list_(pa.int32()))})
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": ["a", "b", None, "a"] * 2})
    found = list(encoding._look_up_batches(iter([batch]), words))
    assert [b.num_rows for b in found] == [3, 3, 2]
    assert [d for b in found for d in b["doc_id"].to_pylist()] == list(range(8))
    assert [r for b in found for r in b["rest"].to_pylist()] == [[], [b"b"], [], []] * 2


def test_long_words_are_encoded_in_little_more_than_linear_time(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    encoder = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    looked_up = []

    class Counted(dict):
        def get(self, key, default=None):
            looked_up.append(key)
            return super().get(key, default)

    letters = np.random.default_rng(3).choice(list("aeinrst漢é"), 20_000)
    word = "".join(letters)  # made up for the test
    assert encoding.merged_ids(word.encode(), Counted(ranks)) == encoder.encode_ordinary(word)
    assert len(looked_up) < 2 * len(word.encode())
