"""Shards: a permutation that can be computed both ways, even counts, odd rows."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from cadence.llm.sharding import place, row_at, shard


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 5000])
def test_place_is_a_permutation_that_row_at_undoes(spark, rows):
    df = spark.range(rows).select("id", place(F.col("id"), rows, 7).alias("p"))
    got = df.withColumn("back", row_at(F.col("p"), rows, 7)).collect()
    assert sorted(r.p for r in got) == list(range(rows))
    assert all(r.back == r.id for r in got)


def test_shards_are_even_and_slots_gapless_with_odd_rows(spark):
    rows = [(i, f"text {i} é") for i in range(100)] + [(1, "text 1 é"), (None, None), (None, None), (7, ""), (8, None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, size int")
    got = shard(docs, shards=7).collect()
    assert len(got) == len(rows)
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    r = next(r for r in got if r.doc_id == 5)
    assert (r.size, r.text_crc32) == (len("text 5 é".encode()) + 8, zlib.crc32("text 5 é".encode()))
    again = shard(docs.repartition(5), shards=7).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_no_documents_give_no_slots(spark):
    assert shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0
