"""Hot-key chunking gives the same results as one window per key.

A tiny chunk size makes every user and session "hot", so every chunk
boundary path is exercised on small data.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.operators.chunks import with_chunks
from cadence.operators.sequences import attribute_to_previous, next_in_group, previous_values, split_by_gap
from cadence.sources import tables

TINY = 7


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_chunks_split_hot_keys(spark, sf001):
    log = tables.listen_log(spark, sf001).where("userId IS NOT NULL")
    chunked = with_chunks(log, "userId", "ts", TINY)
    per_user = chunked.groupBy("userId").agg(F.countDistinct("_chunk").alias("c"), F.count("*").alias("n"))
    assert per_user.where("n > 7 AND c > 1").count() > 0
    # Chunks follow the order: chunk ranges of one key never overlap.
    spans = chunked.groupBy("userId", "_chunk").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    rows = sorted((r.userId, r._chunk, r.lo, r.hi) for r in spans.collect())
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[3] < b[2]


def test_split_by_gap_chunked(spark, sf001):
    rows = tables.listen_log(spark, sf001).where("userId IS NOT NULL").select("userId", "ts", "page")
    plain = split_by_gap(rows, "userId", "ts", 1_800_000)
    chunked = split_by_gap(rows, "userId", "ts", 1_800_000, rows_per_chunk=TINY)
    key = ["userId", "session_no"]
    agg = [F.min("ts"), F.max("ts"), F.count("*")]
    assert _rows(plain.groupBy(*key).agg(*agg)) == _rows(chunked.groupBy(*key).agg(*agg))


def test_previous_values_chunked(spark, sf001):
    rows = tables.listen_log(spark, sf001).where("userId IS NOT NULL AND level IS NOT NULL").select(
        "userId", "ts", "session_id", "itemInSession", "level"
    )
    order = ["ts", "session_id", "itemInSession", "level"]
    plain = previous_values(rows, "userId", order, ["level", "ts"])
    chunked = previous_values(rows, "userId", order, ["level", "ts"], rows_per_chunk=TINY)
    assert _rows(plain) == _rows(chunked)


def test_next_in_group_chunked(spark, sf001):
    log = tables.listen_log(spark, sf001)
    plain = next_in_group(log, "session_id", "itemInSession", "ts")
    chunked = next_in_group(log, "session_id", "itemInSession", "ts", rows_per_chunk=TINY)
    assert _rows(plain) == _rows(chunked)


def test_attribution_chunked(spark, sf001):
    log = tables.listen_log(spark, sf001)
    actions = log.where(F.col("page").isin("ThumbsUp", "ThumbsDown", "AddToPlaylist")).select(
        "session_id", "itemInSession", "page"
    )
    anchors = log.where("page = 'NextSong'").select("session_id", "itemInSession", "song").dropDuplicates(
        ["session_id", "itemInSession"]
    )
    plain = attribute_to_previous(actions, anchors, "session_id", "itemInSession", F.col("song"), "play")
    chunked = attribute_to_previous(
        actions, anchors, "session_id", "itemInSession", F.col("song"), "play", rows_per_chunk=TINY
    )
    assert _rows(plain) == _rows(chunked)
    assert plain.where("play IS NOT NULL").count() > 0
