"""Iterative and learned jobs checked against brute force or held-out quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.plans import baskets, graphs
from cadence.sources import tables


def test_pagerank_matches_power_iteration(spark, sf001):
    log = tables.listen_log(spark, sf001)
    got = {r.artist: r.rank for r in graphs.artist_pagerank(log).collect()}
    nodes = sorted(r.id for r in graphs.artist_nodes(log).collect())
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in graphs.artist_transitions(log).collect():
        w[idx[r.src], idx[r.dst]] += r.w
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.full(n, 1 / n)
    for _ in range(2000):
        x = 0.15 / n + 0.85 * (x @ p + x[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert max(abs(got[a] - x[idx[a]]) for a in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, sf001):
    log = tables.listen_log(spark, sf001)
    got = {r.artist: (r.component, r.size) for r in graphs.artist_components(log).collect()}
    parent = {r.id: r.id for r in graphs.artist_nodes(log).collect()}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    t = graphs.artist_transitions(log).collect()
    weight = {}
    for r in t:
        key = tuple(sorted((r.src, r.dst)))
        weight[key] = weight.get(key, 0) + r.w
    for (a, b), w in weight.items():
        if w >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == expected


def test_communities_cover_every_artist(spark, sf001):
    log = tables.listen_log(spark, sf001)
    out = graphs.artist_communities(log)
    assert out.count() == graphs.artist_nodes(log).count()
    sizes = out.groupBy("community").agg(F.count("*").alias("n"), F.max("size").alias("size")).collect()
    assert all(r.n == r.size for r in sizes)


def test_frequent_sets_match_apriori(spark, sf01):
    # At fewer than 100 baskets the 1% threshold is below one basket and every
    # subset of every basket qualifies, so this runs on the larger folder.
    log, cat = tables.listen_log(spark, sf01), tables.song_catalog(spark, sf01)
    got = {tuple(r["items"]): r["support"] for r in baskets.frequent_song_sets(log, cat).collect()}
    bs = {}
    for r in baskets.session_baskets(log, cat).collect():
        bs.setdefault(r.session_id, set()).add(r.song_id)
    b = list(bs.values())
    threshold = 0.01 * len(b)
    expected, level, size = {}, {frozenset([i]) for s in b for i in s}, 1
    while level:
        counts = {s: sum(1 for x in b if s <= x) for s in level}
        freq = {s: c for s, c in counts.items() if c >= threshold}
        expected.update({tuple(sorted(s)): c for s, c in freq.items()})
        size += 1
        level = {x | y for x in freq for y in freq if len(x | y) == size}
    assert got == expected


def _auc(scored):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    odd = scored.where(F.col("user_id") % 2 == 1).withColumn("label", F.col("label").cast("double"))
    counts = {r["label"]: r["count"] for r in odd.groupBy("label").count().collect()}
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(odd)
    return auc, counts


@pytest.fixture(scope="module")
def sf01_log(spark):
    from tests.conftest import data_root

    return tables.listen_log(spark, f"{data_root()}/sf0.1")
