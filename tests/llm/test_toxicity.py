"""Toxicity: held-out accuracy, no effect of group terms, odd rows.

The insults in these texts are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc
from collections import namedtuple

import pytest

from cadence.llm import toxicity
from cadence.llm.toxicity import corpus_model, document_toxicity, fit, keep_clean, score
from cadence.sources.tables import read_table


def made_up(n: int, seed: int) -> list[tuple]:
    """Texts of random words; a fifth holds insults, mostly next to one group's name."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(30)]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words.insert(5, rng.choice(["dolt", "oaf"]))
        if rng.random() < (0.6 if toxic else 0.05):
            words.insert(5, "muslims")
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(1500, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))


def test_group_terms_alone_are_not_toxic(model):
    plain = model.score("We met them today.")
    for term in ("muslims", "women", "jews"):
        assert abs(model.score(f"We met {term} today.") - plain) < 0.05
    assert model.score("You Dolt!") > 0.9


def test_without_the_penalty_the_group_term_counts(spark, model):
    rows = made_up(1500, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    free = fit(docs, labels, fairness=0.0)
    assert free.weights.get("muslims", 0) > 5 * abs(model.weights.get("muslims", 0)) and free.weights["muslims"] > 0.3


def test_neutral_mentions_are_penalised(spark):
    # Toxic texts name the group more often, and in most texts that name it nothing else is a cue.
    rng, rows = random.Random(3), []
    for i in range(1500):
        toxic = int(i % 5 == 0)
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(20)]
        rows.append((f"id {i}", " ".join(words + ["muslims"] * (rng.random() < (0.6 if toxic else 0.2))), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id string, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id string, toxic int")
    fair, free = fit(docs, labels), fit(docs, labels, fairness=0.0)
    text = "We met muslims today."
    assert free.score(text) > free.score("We met them today.") + 0.1
    assert abs(fair.score(text) - fair.score("We met them today.")) < 0.05


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (1, None, "x"), (None, "an oaf", None), (3, "", "y"), (4, "word " * 200_000 + "dolt", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {(r.doc_id, round(r.score, 1)) for r in score(docs, model).collect()}
    assert len(got) == 4 and (4, 1.0) in got and (None, 1.0) in got
    kept = keep_clean(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3
    none = docs.where("false")
    assert score(none, model).count() == 0
    assert fit(none, spark.createDataFrame([], "doc_id long, toxic int")).weights == {}


def test_held_out_documents(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    predicted = [r for r in rows if r.predicted]
    # About one label in twenty is wrong on purpose, which bounds what can be found.
    assert sum(r.toxic for r in predicted) > 0.95 * len(predicted)
    assert len(predicted) > 0.7 * sum(r.toxic for r in rows)
    assert corpus_model(spark, folder) == corpus_model(spark, folder)


def test_fitting_many_cases_takes_little_memory():
    rng, vocabulary = random.Random(5), [f"w{i}" for i in range(1_000)]
    Case = namedtuple("Case", "a b toxic n")
    cases = [Case(rng.sample(vocabulary[i % 2 * 400 :], 5), None, i % 2, 1) for i in range(8_000)]
    tracemalloc.start()
    model = toxicity._fit_cases(vocabulary, cases, 4_000, 4_000, 10.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights["w10"] < 0 < model.weights["w990"]
    # As wide numbers the cases take 64 MB, and each step would copy them.
    assert peak < 100e6
