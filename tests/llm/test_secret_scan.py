"""Secrets: known formats against Python's re, random strings, redaction, odd rows.

All credentials in these texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from cadence.llm.secret_scan import redact, secrets
from cadence.llm.spans import joined

PATTERNS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def expected(text: str | None) -> str:
    found = [
        (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
        for i, (kind, (pattern, valid)) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(m)
    ]
    return ",".join(s for _, _, s in sorted(found))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    parts = ["token = ", 'API_KEY: "', "secret:", "passwd=", "é🙂 ", "AKIA", "abc", "0123456789abcdef", "Zx9_", "=", "'", " ", "\n", "the words ", "A1B2C3D4E5F6G7", "-", "ſecret=", "tokEn"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "token=" * 20_000, "0" * 50_000 + "x" * 10 + "f" * 17]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")


def test_known_formats(docs):
    got = secrets(docs).select("text", joined(F.col("base")).alias("spans")).collect()
    assert len(got) == 405
    for r in got:
        assert r.spans == expected(r.text)


def test_random_strings_are_found_and_names_are_not(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(28, 60))) for _ in range(200)]
    words = "user profile image upload session cache index handler default value report table column update".split()
    names = ["_".join(rng.choices(words, k=5)) + str(rng.randrange(100)) for _ in range(2000)]
    rows = [(i, f"call {x} now") for i, x in enumerate(keys + names)]
    got = secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(found) > 0").collect()
    found = {r.doc_id for r in got}
    assert len(found & set(range(200))) >= 190
    assert len(found - set(range(200))) <= 40


def test_short_ordinary_names_are_left_alone(spark):
    rng = random.Random(5)
    words = "User Profile Image Upload Session Cache Index Handler Default Value Report Table Column Update Get Set".split()
    names = set()
    while len(names) < 1500:
        name = "".join(rng.choices(words, k=rng.randrange(3, 6))) + str(rng.randrange(10))
        if 20 <= len(name) <= 24:
            names.add(name)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"call {x} now") for i, x in enumerate(keys + sorted(names))], "doc_id long, text string")
    found = {r.doc_id for r in secrets(docs).where("size(found) > 0").collect()}
    assert len([i for i in found if i >= 300]) < 1500 / 50
    assert len([i for i in found if i < 300]) >= 270


def test_a_short_key_in_a_long_path_is_found(spark):
    rng = random.Random(6)
    path = "assets/images2/" * 50
    texts = [path + "".join(rng.choices(string.ascii_letters + string.digits, k=100)) + "/" + path for _ in range(30)] + [path * 2] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in secrets(docs).where("size(found) > 0").collect()} == set(range(30))


def test_no_documents(spark):
    assert secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_random_parts_of_long_strings_are_found(spark):
    rng = random.Random(3)
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    start = "Assets/images2/" * 60
    texts = [start + key(800) for _ in range(20)] + [start + key(800) + start for _ in range(20)] + [start * 2] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets(docs).where("size(found) > 0").select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == list(range(40))


def test_redaction_changes_only_secrets(spark):
    text = "é🙂 token = 'abcdefghijkl0123' and 0123456789abcdef0 end"
    rows = [(1, text, 5), (1, text, 5), (2, "clean", 5), (None, None, 5)]
    docs = spark.createDataFrame(rows, "found long, text string, n_chars long")
    out = redact(docs)
    assert out.columns == docs.columns
    new = "é🙂 [secret]' and [secret] end"
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, new, len(new))] * 2 + [(2, "clean", 5), (None, None, 5)], key=str)
    assert redact(docs.where("false")).count() == 0
