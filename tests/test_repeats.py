"""Repeated rows, on made-up rows."""

from __future__ import annotations

import pytest

from cadence.operators import repeats


@pytest.mark.parametrize("most", [repeats.MOST_HASHES, 1])
def test_distinct_rows_keep_what_differs_in_any_column(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_HASHES", most)
    rows = [("a", 1, 0.0), ("a", 1, -0.0), ("a", None, 1.5), ("a", None, 1.5), ("A", None, 1.5), (None, None, None), (None, None, None), ("b", 2, float("nan")), ("b", 2, float("nan")), ("c ", 3, 1.0), ("c", 3, 1.0)]
    df = spark.createDataFrame(rows, "s string, i int, d double")
    got = sorted(repr(tuple(r)) for r in repeats.distinct_rows(df).collect())
    assert got == sorted(repr(tuple(r)) for r in df.distinct().collect())
    assert len(got) == 7


def test_single_rows_are_not_shuffled(spark):
    df = spark.range(1000).selectExpr("id", "concat('text ', id) AS text")
    single, repeated = repeats.split_repeats(df.union(df.where("id < 3")))
    assert (single.count(), repeated.count()) == (997, 6)
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
