"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from cadence.llm.near_duplicates import keep_first, near_duplicate_groups


def brute_force(rows: list[tuple], length: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                ra, rb = sorted((root(a), root(b)))
                parent[rb] = ra
    return {d: (len(sets[d]), root(d)) for d in ids}


def corpus(seed: int) -> list[tuple]:
    """Random texts with exact copies, near copies of near copies, common lines and short texts."""
    rng, rows = random.Random(seed), []
    word = lambda: "".join(rng.choices("abcdeé", k=rng.choice([1, 2, 5])))
    for _ in range(60):
        rows.append([word() for _ in range(rng.choice([1, 2, 3, 4, 30, 80, 200]))])
    for _ in range(240):
        copy = list(rng.choice(rows))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            copy[rng.randrange(len(copy))] = word()
        rows.append(copy + ["all", "rights", "are", "reserved"] * rng.choice([0, 0, 0, 1]))
    ids = rng.sample(range(10_000), len(rows))
    return [(i, rng.choice([" ", "\n", "\t "]).join(w).title()) for i, w in zip(ids, rows)]


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_brute_force(spark, length, percent):
    rows = [*corpus(length), (20_000, None), (20_001, ""), (20_002, " \n")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = near_duplicate_groups(docs, length, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, length, percent)
    kept = keep_first(docs, length, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got})


def test_odd_rows(spark):
    long = "lorem ipsum dolor " * 50_000
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "A b c d"), (None, "x y"), (1, long), (2, long + "x"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs, 3, 90).collect()
    groups = sorted(((r.doc_id, r.component_id) for r in got), key=str)
    # The two long texts share three of four n-grams.
    assert groups == sorted([(3, 3), (3, 3), (None, 3), (None, None), (1, 1), (2, 2), (9, 9)], key=str)
    assert near_duplicate_groups(docs.where("false"), 3, 90).count() == 0
