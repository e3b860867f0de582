"""Column expressions, and a property of the latest-per-key operator."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.functions import (
    epoch_ms_to_timestamp,
    hour_start,
    platform_of,
    region_of,
    truncate_utf8,
    week_start,
)
from cadence.operators.latest import latest_per_key


def test_truncate_never_splits_characters(spark):
    rows = [("a" * 199 + "é",), ("ab",), ("é" * 150,), ("𝄞" * 60,), (None,)]
    out = spark.createDataFrame(rows, "s string").select(truncate_utf8("s", 200).alias("t")).collect()
    got = [r.t for r in out]
    assert got[0] == "a" * 199
    assert got[1] == "ab"
    assert got[2] == "é" * 100
    assert got[3] == "𝄞" * 50
    assert got[4] is None


def test_time_parts_are_utc_whatever_the_session_zone(spark):
    # The test session runs in America/Los_Angeles.
    df = spark.createDataFrame([(1546300799999,), (1541289600000,)], "ts long")
    out = df.select(
        epoch_ms_to_timestamp("ts").alias("t"), hour_start("ts").alias("h"), week_start("ts").alias("w")
    ).collect()
    assert out[0].t == dt.datetime(2018, 12, 31, 23, 59, 59)
    assert out[0].h == dt.datetime(2018, 12, 31, 23, 0)
    assert out[0].w == dt.date(2018, 12, 31)
    assert out[1].w == dt.date(2018, 10, 29)


def test_platform_and_region(spark):
    rows = [
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 11)", "Oslo, NO"),
        ("Mozilla/5.0 (Windows NT 10.0; Linux)", "A, B, C "),
        (None, "Nowhere"),
        ("curl/7", None),
    ]
    out = spark.createDataFrame(rows, "ua string, loc string").select(
        platform_of("ua").alias("p"), region_of("loc").alias("r")
    ).collect()
    assert [r.p for r in out] == ["ios", "windows", "other", "other"]
    assert [r.r for r in out] == ["NO", "C", None, None]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)),
        max_size=25,
    )
)
def test_latest_per_key_equals_max_join(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = sorted(map(tuple, latest_per_key(df, "k", "o").collect()))
    best = {}
    for k, o, _ in rows:
        if k is not None and o is not None:
            best[k] = max(best.get(k, o), o)
    expected = sorted((k, o, v) for k, o, v in rows if k is not None and o is not None and best[k] == o)
    assert got == expected
