"""Personal data: strict formats against Python's re, additions, odd rows.

All personal data in these texts is made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cadence.llm.personal_data import personal_data
from cadence.llm.spans import joined


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def count(m: re.Match) -> int:
    return len(re.sub("[^0-9]", "", m[0]))


STRICT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
}


def expected(text: str | None) -> str:
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (pattern, valid) in STRICT.items()
        for m in re.finditer(pattern, text or "")
        if valid(m)
    )


def test_strict_formats(spark):
    rng = random.Random(6)
    parts = ["a.b", "@", "x-1", ".", "com", "_", " ", "-", "+", "(", ")", "1", "22", "255", "256", "0007", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 555-0100", "10.0.0.1", "é🙂", "\n", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    texts += [None, "", "a" * 20_000, "1" * 20_000, "1 " * 20_000, "1." * 2_000, "a@b." * 2_000, "+1" * 2_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = personal_data(docs).select("text", joined(F.col("base")).alias("base"), joined(F.col("found")).alias("found")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.base == expected(r.text)
        assert r.found.startswith(r.base)
    assert personal_data(docs.where("false")).count() == 0


@pytest.mark.parametrize("noise", ["chapter", "item"])
def test_numbers_like_confirmed_ones_are_added(spark, noise):
    rng = random.Random(9)
    group = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"please call +1 ({group(3)}) 555-{group(4)} today" for _ in range(300)]
    texts += [f"{noise} {group(4)} {group(3)} of it" for _ in range(300)]
    texts += ["you can write to jane.doe@example.com soon"] * 80 + ["you can write to jane.doe (at) example (dot) com soon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data(docs).select("doc_id", joined(F.col("found")).alias("spans")).collect()}
    assert all(got[i].startswith("phone:") for i in range(300))
    assert not any(got[i] for i in range(300, 600))
    assert got[680].startswith("written_email:")


def test_common_national_numbers_and_written_addresses_are_added(spark):
    rng = random.Random(2)
    group = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: rng.choice(["jane.doe", "max_m", "r2", "info"])
    number = lambda: f"({group(3)}) 555-{group(4)}"
    texts = [f"please call {number()} today" for _ in range(900)]
    texts += [f"you can write to {name()} (at) example (dot) com soon" for _ in range(450)]
    texts += [f"you can write to {name()} at example dot com soon" for _ in range(450)]
    texts += [f"please call +1 {number()} today" for _ in range(100)]
    texts += [f"you can write to {name()}@example.com soon" for _ in range(100)]
    texts += [f"order {group(5)} {group(5)} is done" for _ in range(300)]
    texts += [f"order {group(3)} {group(4)} is done" for _ in range(300)]
    texts += ["they sat at home. Then it rained"] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data(docs).select("doc_id", joined(F.col("found")).alias("spans")).collect()}
    assert all(got[i].startswith("number:") for i in range(900))
    assert all(got[i].startswith("written_email:") for i in range(900, 1800))
    assert not any(got[i] for i in range(2000, 2900))
