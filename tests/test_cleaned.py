"""Nearest-value matching, exact percentiles and profile periods against plain Python, hot keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cadence.operators.nearest import match_nearest
from cadence.operators.quantiles import exact_percentiles
from cadence.plans.cleaned import user_profile_history
from cadence.sources import tables


def test_nearest_equals_trying_every_offer(spark):
    rng = random.Random(4)
    value = lambda: rng.choice([None, *range(12)])
    asked = [(rng.choice(["hot", "hot", "b", None]), value()) for _ in range(60)]
    offered = [(rng.choice(["hot", "b", "c", None]), value(), rng.choice("pqrstu")) for _ in range(40)] + [("d", None, "z"), ("d", None, "y")]
    asked += [("d", 3), ("e", 3)]
    got = match_nearest(
        spark.createDataFrame(asked, "k string, v long"), spark.createDataFrame(offered, "k string, v long, p string"), ["k"], "v", "p"
    ).collect()
    want = {}
    for k, v in asked:
        near = [(abs(v - o[1]) if v is not None and o[1] is not None else 99, o[2]) for o in offered if o[0] == k and k]
        if near:
            want[k, v] = min(near)[1] if v is not None else min(near, key=lambda n: n[1])[1]
    assert {(r.k, r.v): r.p for r in got} == want and len(got) == len(want)


def test_percentiles_equal_a_full_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["paid", *["free"] * 20, None]), rng.choice([None, *range(-300, 300)])) for _ in range(3000)]
    rows.append(("one", 7))
    percents = [1, 25, 50, 75, 90, 100]
    got = exact_percentiles(spark.createDataFrame(rows, "level string, v long"), "level", "v", percents, per_bin=16).collect()
    want = {}
    for level in {r[0] for r in rows}:
        values = sorted(v for g, v in rows if g == level and v is not None)
        for p in percents:
            want[level, p] = next(v for i, v in enumerate(values, 1) if 100 * i >= p * len(values))
    assert {(r.level, r.percent): r.v for r in got} == want and len(got) == len(want)


def test_profile_periods_don_t_depend_on_order_or_chunks(spark, odd):
    updates = tables.user_updates(spark, odd)
    want = sorted(map(tuple, user_profile_history(updates).collect()), key=str)
    shuffled = updates.orderBy(F.rand(3)).unionByName(updates.limit(50))
    assert sorted(map(tuple, user_profile_history(shuffled, rows_per_chunk=2).collect()), key=str) == want
    by_user: dict = {}
    for user, *profile, start, end in sorted(want, key=lambda r: (r[0], r[5])):
        by_user.setdefault(user, []).append((profile, start, end))
    for periods in by_user.values():
        assert periods[-1][2] is None
        assert all(a[2] == b[1] and a[0] != b[0] for a, b in zip(periods, periods[1:]))
