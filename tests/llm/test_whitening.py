"""Whitening: exact sums and covariance against plain integers, the registered columns, odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadence.llm.whitening import cross_products, embedding_components, fit, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def made_up(n: int, dimensions: int, seed: int = 5) -> list[tuple]:
    rng = np.random.default_rng(seed)
    values = (rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions))).astype(np.float32)
    return [(i, [float(c) for c in v], "x") for i, v in enumerate(values)]


@pytest.mark.parametrize("largest", [2, 50, 2**20, 2**40])
def test_common_bits_give_exact_products(largest):
    rng = np.random.default_rng(3)
    values = np.column_stack([rng.integers(0, largest, 130), np.zeros(130, np.int64), rng.integers(0, 7, 130)])
    bits = np.array([int(v).bit_length() for v in values.max(axis=0)])
    parts = cross_products(values, bits).astype(object)
    got = sum(part << 16 * i for i, part in enumerate(parts))
    exact = values.astype(object)
    assert (got == np.triu(exact.T @ exact)).all()


def test_registered_columns_against_plain_integers(spark, tmp_path):
    rows = made_up(300, 5)
    odd = [(900, None, "x"), (901, [1.0, None, 2.0, 1.0, 1.0], "x"), (902, [math.inf, 1.0, 1.0, 1.0, 1.0], "x"), (None, [0.5] * 5, "x")]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = embedding_components(spark, str(tmp_path))
    assert dict(result.dtypes) == {
        "vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
        "whitened": "double", "explained": "double", "identity_error": "double",
    }
    x = [[math.floor(64 * c) + 1000000 for c in v] for _, v, _ in rows] + [[32 + 1000000] * 5]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    ids = [r[0] for r in rows] + [None]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in zip(ids, x)}
    got = result.collect()
    assert len(got) == 5 * n and {r.n for r in got} == {n}
    assert {r.vec_id: r.deviation for r in got} == deviation
    centred = np.array([[c - s / n for c, s in zip(v, sums)] for v in x])
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    explained = {r.component: r.explained for r in got}
    assert np.allclose([explained[i + 1] for i in range(5)], values / values.sum(), rtol=1e-9)
    table = {(r.vec_id, r.component): r.whitened for r in got}
    white = np.array([[table[i, c] for c in range(1, 6)] for i in ids])
    assert np.abs(white.T @ white / n - np.eye(5)).max() < 1e-9 and got[0].identity_error < 1e-9
    # Each component is a unit eigenvector's projection over the root of its eigenvalue.
    axes = np.linalg.lstsq(centred, white * np.sqrt(values), rcond=None)[0]
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-9)


def test_the_number_of_tasks_changes_nothing(spark):
    vectors = spark.createDataFrame(made_up(200, 4), SCHEMA)
    one, many = fit(vectors.coalesce(1)), fit(vectors.repartition(9))
    assert (one.sums, one.n, one.projection.tolist()) == (many.sums, many.n, many.projection.tolist())


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit(empty) is None and whiten(empty, None).count() == 0
    # Equal vectors have no variance, so no component is left.
    same = spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)
    got = whiten(same, fit(same)).collect()
    assert len(got) == 3 and all(r.whitened == [] and r.deviation == 0 for r in got)
    # The more frequent length counts; very large entries stay exact.
    rows = [(1, [1.0, 2.0], "a"), (2, [3e9, 2.0], "a"), (3, [0.0, 5.0], "a"), (4, [1.0], "a"), (5, [], "a")]
    mixed = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: r for r in whiten(mixed, fit(mixed)).collect()}
    x = {i: [math.floor(64 * float(np.float32(c))) for c in v] for i, v, _ in rows[:3]}
    sums = [sum(c) for c in zip(*x.values())]
    assert {i: int(r.deviation) for i, r in got.items()} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in x.items()
    }
