"""Repeated passages against a brute-force search of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from cadence.llm.passages import document_passages, repeated_passages
from cadence.sources.tables import read_table


def brute_force(rows: list[tuple], length: int) -> dict:
    words = {d: (t or "").encode().split() for d, t in rows}
    first: dict = {}
    for d in sorted(words):
        for i in range(len(words[d]) - length + 1):
            first.setdefault(tuple(words[d][i : i + length]), d)
    result = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < d:
                gone.update(range(i, i + length))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        result[d] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("length", [6, 7, 50])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    text = lambda n: ["".join(rng.choices("abcé", k=rng.choice([1, 6]))) for _ in range(n)]
    shared = [text(n) for n in (length - 1, length, length + 1, 3 * length)] + [["ha"] * (2 * length)]
    rows = []
    for i in rng.sample(range(5_000), 150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else text(rng.randrange(length)) for _ in range(4)]
        words = [w for p in parts for w in p]
        rows.append((i, " ".join(words)))
        if rng.random() < 0.2:
            rows.append((i + 10_000, "\n".join(words)))
    rows += [(20_000, None), (20_001, ""), (20_002, None), (20_003, " ".join(shared[3] * 2000))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.sha256) for r in repeated_passages(docs, length).collect()}
    assert got == brute_force(rows, length)


def test_equal_rows_and_null_ids(spark):
    text = " ".join(str(i) for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_removed) for r in repeated_passages(docs).collect()}
    assert got == {(1, 80, 0), (2, 80, 80), (None, 80, 0)}
    assert repeated_passages(docs.where("false")).count() == 0


def test_equal_rows_that_lose_a_passage_are_one_document(spark):
    passage = " ".join(str(i) for i in range(60))
    rows = [(1, passage + " a", 1), (2, "b " + passage, 2), (2, "b " + passage, 2), (2, "b " + passage, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeated_passages(docs).collect())
    assert got == [(1, 61, 0, None), (2, 61, 60, "b")]


def test_query_returns_digests_of_the_words_left(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    out = document_passages(spark, sf001)
    assert out.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in out.collect()}
    assert got == brute_force(rows, 50)
