"""Vector duplicates against all pairs; the lattice decoder against all near points."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.llm.vectors import compare_block, duplicate_vectors, e8_neighbours, nearest_e8


def test_no_lattice_point_is_nearer_than_the_decoded_one():
    points = np.random.default_rng(3).normal(0, 2, (2000, 8))
    best, around = nearest_e8(points), e8_neighbours()
    assert len({tuple(n) for n in around}) == 240 and ((around**2).sum(axis=1) == 8).all()
    away = ((points - best / 2) ** 2).sum(axis=1)
    others = ((points[:, None] - (best[:, None] + around[None]) / 2) ** 2).sum(axis=2)
    assert (away <= others.min(axis=1) + 1e-12).all() and away.max() <= 1 + 1e-12


def clusters(seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for center in rng.normal(0, 1, (60, 64)):
        for _ in range(rng.integers(1, 12)):
            noise = rng.normal(0, 0.14 * rng.random(), 64)
            rows.append(((center + noise) * rng.uniform(0.1, 9)).astype(np.float32).tolist())
    rows += rows[:15] + [rows[3]] * 20
    return [(int(i), v, int(rng.integers(0, 2)) if k % 3 else 1) for k, (i, v) in enumerate(zip(rng.permutation(9_000), rows))]


def all_pairs(rows: list[tuple], threshold: float) -> dict:
    units = np.array([v for _, v, _ in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    linked = (units @ units.T >= threshold) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    least = ids.copy()
    for _ in rows:
        least = np.minimum(least, np.where(linked, least[None], 10**9).min(axis=1))
    return {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}


@pytest.mark.parametrize("block", [1_000, 4])
def test_equals_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr("cadence.llm.vectors.BLOCK", block)
    rows = clusters(block)
    nan, inf = float("nan"), float("inf")
    odd = [(9_001, None, 1), (9_002, [0.0] * 64, 1), (9_003, [nan] * 64, 1), (9_004, [inf] + [1.0] * 63, 1)]
    odd += [(9_005, [None] + [1.0] * 63, 1), (9_006, [1.0] * 64, None), (9_007, [1.0] * 64, None), (9_008, [], 1), (9_009, [1.0] * 3, 1)]
    odd += [(9_010, [1.0] * 64, 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in duplicate_vectors(docs).collect()}
    assert got == all_pairs(rows, 0.98) | {r[0]: (0, r[0], True) for r in odd}


def test_no_vectors_and_null_ids(spark):
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (4, [2.0, 4.0], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((str(r.vec_id), r.n_links, r.component_id) for r in duplicate_vectors(docs).collect())
    assert got == [("3", 1, 3), ("4", 1, 3), ("None", 0, None), ("None", 0, None)]
    assert duplicate_vectors(docs.where("false")).count() == 0


def test_a_pair_is_counted_in_its_lowest_common_cell_only():
    units = np.array([[1.0, 0], [1.0, 0]])
    both, copies, nobody = np.array([True, True]), np.array([1, 1]), np.zeros(0, np.int64)
    assert compare_block(units, both, both, copies, nobody, nobody, 0.9)[0].tolist() == [1, 1]
    owners, lower = np.array([0, 1]), np.array([5, 5])
    assert compare_block(units, both, both, copies, owners, lower, 0.9)[0].tolist() == [0, 0]
