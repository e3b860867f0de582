"""What jobs move between tasks, on made-up rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from cadence.operators.graph import label_propagation, pagerank
from cadence.plans.baskets import session_song_pairs
from cadence.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_song_pairs_are_counted_as_numbers(spark):
    baskets = {s: {n for n in range(9) if (s * 7 + n * n) % 4} for s in range(12)}
    log = [(s, "NextSong", f"title {n}", "artist") for s, songs in baskets.items() for n in songs]
    catalog = [(f"title {n}", "artist", f"S{n}") for n in range(9)]
    got = session_song_pairs(
        spark.createDataFrame(log, "session_id int, page string, song string, artist string"),
        spark.createDataFrame(catalog, "title string, artist_name string, song_id string"),
    )
    held = {(a, b): sum(a in s and b in s for s in baskets.values()) for a, b in combinations(range(9), 2)}
    assert sorted(map(tuple, got.collect())) == sorted((f"S{a}", f"S{b}", n) for (a, b), n in held.items() if n >= 3)
    assert "Exchange hashpartitioning" in _plan(got) and "hashpartitioning(song_a" not in _plan(got)


def test_graph_rounds_broadcast_no_nodes(spark):
    nodes = spark.createDataFrame([(f"artist {n}",) for n in range(7)], "id string")
    pairs = [(f"artist {a}", f"artist {b}", w) for a, b, w in [(0, 1, 3), (1, 2, 1), (2, 0, 1), (3, 4, 2), (4, 5, 9)]]
    ranks = pagerank(nodes, spark.createDataFrame(pairs, "src string, dst string, w long"), max_iter=3)
    groups = label_propagation(nodes, spark.createDataFrame(pairs, "a string, b string, w long"), max_iter=3)
    assert sum(r.rank for r in ranks.collect()) == pytest.approx(1)
    for found in ranks, groups:
        assert sorted(r.id for r in found.collect()) == [f"artist {n}" for n in range(7)]
        assert "SortMergeJoin" in _plan(found) and "Broadcast" not in _plan(found)


@pytest.mark.parametrize("layout", [{"bucket_by": "song", "sort_by": "at"}, {"slice_by": "song"}])
def test_rows_already_in_their_layout_are_not_shuffled(spark, tmp_path, layout):
    store = TableStore(spark, str(tmp_path / "s"), buckets=3)
    plays = store.write("plays", spark.range(60).selectExpr("id % 11 AS song", "60 - id AS at"), **layout)
    context = spark.sparkContext
    context.setJobGroup(str(tmp_path), "write the table again")
    try:
        new = store.stage("plays", plays.where("at > 20"), in_layout=True, **layout)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(str(tmp_path))]
    assert stages and set(stages) == {1}
    store.switch(new)
    kept = store.read("plays")
    assert sorted(map(tuple, kept.collect())) == sorted((i % 11, 60 - i) for i in range(40))
    # Readers that rely on the layout find every row too.
    assert {r.song: r["count"] for r in kept.groupBy("song").count().collect()} == {s: len(range(s, 40, 11)) for s in range(11)}
