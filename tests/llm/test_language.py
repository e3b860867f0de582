"""Language of texts: phrases against a plain search, held-out accuracy, odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cadence.llm import language
from cadence.llm.language import Languages, character_classes, count_phrases, document_languages, encoded, identify, learn, parsing_table
from cadence.sources.tables import read_table


def phrases(text: str, labelled: str) -> int:
    """Longest stretches found by plain search."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in labelled:
            size += 1
        # A letter that doesn't occur is a phrase of its own.
        count, at = count + 1, at + size
    return count


def test_phrases_equal_a_plain_search():
    rng = random.Random(2)
    classes = character_classes(list("abc"))
    for _ in range(30):
        labelled = re.sub(" +", " ", "".join(rng.choices("abc ", k=rng.randint(1, 60))))
        texts = [re.sub(" +", " ", "".join(rng.choices("abcz ", k=rng.randint(0, 90)))) for _ in range(6)]
        codes = encoded([labelled], classes)[0].tolist()
        model = Languages(["x"], classes, parsing_table(codes, 6).ravel(), np.zeros(1, np.int64), np.ones(1))
        letters, counts, _ = encoded(texts, classes)
        assert count_phrases(letters, counts, model)[0].tolist() == [phrases(t, labelled) for t in texts]


@pytest.fixture(scope="module")
def model(spark):
    rows = [("the cat and the dog sat on the mat, and then they went home", "en"), ("der hund und die katze saßen auf der matte und gingen heim", "de")]
    return learn(spark.createDataFrame(rows + [(None, "fr"), ("sans nom", None)], "text string, lang string"))


def test_odd_rows(spark, model):
    assert model.names == ["de", "en"]
    rows = [
        (1, "The dog and the mat", "x"), (1, "The dog and the mat", "x"), (None, "DIE KATZE UND DER HUND", None),
        (3, None, "x"), (4, "", "x"), (5, "12, 3!\n", "x"), (6, "и", "x"), (7, "und die " * 100_000, "x"), (8, "...the...dog", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = identify(docs, model)
    assert got.columns == ["doc_id", "lang_pred", "score"]
    found = sorted((r.doc_id or 0, r.lang_pred) for r in got.collect())
    assert found == [(0, "de"), (1, "en"), (1, "en"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (7, "de"), (8, "en")]
    assert all(0 <= r.score <= 1 for r in got.collect())
    assert identify(docs.where("false"), model).count() == 0
    nothing = learn(docs.select("text", "doc_id").withColumnRenamed("doc_id", "lang").where("false"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}


def test_neighbours_in_a_batch_change_nothing(spark, model):
    docs = spark.createDataFrame([(i, f"{'katze ' * (i % 3)} the dog {i}") for i in range(60)], "doc_id int, text string")
    one = identify(docs.coalesce(1), model).collect()
    assert sorted(one) == sorted(identify(docs.repartition(7), model).collect())


def test_registered_columns_and_held_out_accuracy(spark, sf01):
    result = document_languages(spark, sf01)
    assert dict(result.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}
    labels = read_table(spark, sf01, "documents").select("doc_id", "lang")
    rows = result.join(labels, "doc_id").where("held_out AND lang_pred != 'und'").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert language.learn(read_table(spark, sf01, "documents")).names == ["de", "en", "es", "fr"]
