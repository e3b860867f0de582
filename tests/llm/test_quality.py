"""Quality rules: counts by plain Python, held-out junk, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cadence.llm.quality import document_quality, fit, judge
from cadence.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside.update(range(i, i + 5))
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_counts_and_odd_rows(spark):
    rng = random.Random(2)
    parts = ["a", "be é", "#x", "\n", "\n", " ", "\t\x0b", "one two three four five six ", " ", "\x1c", "🙂|<", "line\n", "line \n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)] + [None, "", "\n \n", "word " * 300_000, "x" * 10**6]
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(None, "no id", "c"), (1, texts[1], "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = judge(docs, None).collect()
    assert len(got) == len(rows)
    for r in got:
        want = expected("no id" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert r.kept != r.base_failed
    assert judge(docs.where("false"), None).count() == 0
    assert fit(docs, spark.createDataFrame([], "doc_id long, quality int")) is None


def test_junk_goes_and_good_documents_stay(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    train = F.col("doc_id") % 2 == 0
    rows = judge(docs, fit(docs, labels.where(train))).join(labels.where(~train), "doc_id").where("NOT base_failed").collect()
    junk, good = [r for r in rows if r.quality == 0], [r for r in rows if r.quality == 1]
    assert sum(not r.kept for r in junk) > 0.85 * len(junk)
    assert sum(r.kept for r in good) > 0.98 * len(good)
    assert document_quality(spark, folder).count() == docs.count()
