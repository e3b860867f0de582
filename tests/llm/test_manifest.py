"""Merkle manifest against a plain construction in Python, on documents with odd rows."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from cadence.llm.manifest import document_manifest, prove

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each leaf's siblings before and after it on every level."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                sides = "".join(nodes[run.start : at]), "".join(nodes[at + 1 : run.stop])
                for leaf in members[at]:
                    paths[leaf].append(sides)
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [h(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    def leaf(doc_id, text, lang, source, n_chars) -> str:
        values = (doc_id, source, lang, n_chars, text)
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    by_language: dict = {}
    for row in rows:
        by_language.setdefault(row[2], []).append(row)
    languages = sorted(by_language, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in languages:
        ordered = sorted(by_language[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append((ordered, *tree([leaf(*r) for r in ordered])))
    root, above = tree([t[1] for t in trees])
    out = []
    for (ordered, subroot, paths), upper in zip(trees, above):
        for row, path in zip(ordered, paths):
            path = path + upper
            doc_id, text = row[:2]
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(doc_id, text, *row[2:])
            for before, after in path:
                node = h(before, node, after)
            proof = h(*[side for sides in path for side in sides])
            out.append((doc_id, leaf(*row), subroot, root, proof, node, node == root))
    return out


def made_up(n: int, languages: list, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i, rng.choice(["Grüße An", "plain", "", None, "ABC " * 5]), rng.choice(languages), "s", i % 5) for i in range(n)]
    return rows + rows[:3] + [(None, "No Id", languages[0], None, None)] * 2


@pytest.mark.parametrize(
    "rows",
    [
        made_up(700, ["en"] * 8 + ["de", "é", "z", None]),
        made_up(40, [f"l{i}" for i in range(11)]),
        [(3, "One", "en", "s", 3)],
        [(7, "Same", "en", "s", 4)] * 30,
    ],
    ids=["hot language", "many languages", "one row", "equal rows"],
)
def test_registered_columns_equal_a_plain_construction(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    result = document_manifest(spark, str(tmp_path))
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, result.collect()), key=key) == sorted(plain(rows), key=key)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, doc_id long, digest string, note string")
    assert prove(empty).columns == ["lang", "doc_id", "digest", "note", "subroot", "root", "path"]
    assert prove(empty).count() == 0
