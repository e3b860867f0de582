"""Mixes: targets by hand-made water filling, words taken, order, odd rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cadence.llm import mixing
from cadence.llm.mixing import mix_plan, mixed, training_time

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        left, open_ = total - sum(fixed.values()), [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for i in range(400):
        source = ["a", "b", "c", None, "hot"][min(i % 9, 4)]
        rows.append((i, "  ".join(f"w{i}x{j}" for j in range(i % 37)) + "\n", source, 1))
    rows += [(900, "one\ttwo", "tiny", 2), (901, None, "empty", 2), (5, None, None, 3), (None, "x y z", "b", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_targets_and_words_taken(docs):
    plan = mix_plan(docs).select("doc.*", F.col("size").alias("words"), "source_size", "target", "taken").toPandas()
    plan.columns = ["doc_id", "text", "source", "size", "words", "source_size", "target", "taken"]
    assert len(plan) == docs.count()
    assert list(plan.words) == [len(WORD.findall(t or "")) for t in plan.text]
    sizes: dict = {}
    for s, w in zip(plan.source, plan.words):
        sizes[s] = sizes.get(s, 0) + w
    want = expected_targets(sizes)
    for source, group in plan.groupby("source", dropna=False):
        key = None if source is None or source != source else source
        assert group.target.iloc[0] == pytest.approx(want[key])
        # Whole documents only, so the target is met up to half a document.
        assert abs(group.taken.sum() - want[key]) <= group.words.max() / 2
        assert all(t in (0, w, 2 * w, 3 * w) for t, w in zip(group.taken, group.words))


def test_mixed_rows_hold_the_words_taken(docs):
    out = mixed(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    taken = {
        r.doc_id: r.taken for r in mix_plan(docs).groupBy("doc.doc_id").agg(F.sum("taken").alias("taken")).collect()
    }
    got: dict = {}
    for r in rows:
        got[r.doc_id] = got.get(r.doc_id, 0) + len(WORD.findall(r.text))
    assert got == {k: v for k, v in taken.items() if v}
    assert rows == mixed(docs.repartition(3)).collect()


def test_only_whole_texts_are_mixed(docs):
    texts = {r.text for r in docs.collect()}
    assert {r.text for r in mixed(docs).collect()} <= texts


def test_many_ranges_and_very_long_texts(spark, monkeypatch):
    rows = [(i, "w " * (1 + i % 50), "hot" if i % 3 else "b") for i in range(3000)] + [(-1, "long " * 200_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("_key", F.lit(1)).withColumn("starts", F.lit(2))
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 50)
    plan = mix_plan(docs, keep=["source"]).groupBy("doc.source").agg(F.sum("taken"), F.first("target"), F.max("size")).collect()
    assert len(plan) == 3
    for source, taken, target, longest in plan:
        assert abs(taken - target) <= (longest / 2 if source == "c" else 25)
    assert mixed(docs).columns == docs.columns


def test_training_time_inverts_the_demand(spark):
    df = spark.range(101).select((F.col("id") / 100.0).alias("t"))
    for tilt in (-0.5, 0.0, 0.5):
        demand = 70 * (F.col("t") + tilt * (F.col("t") * F.col("t") - F.col("t")))
        back = df.select("t", training_time(demand, F.lit(70.0), F.lit(tilt)).alias("b")).collect()
        assert all(abs(r.t - r.b) < 1e-9 for r in back)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_plan(none).count() == 0 and mixed(none).count() == 0
