"""Table store switching, restartable loads, increments, layout and plan shapes."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from cadence.plans import pipeline, quality
from cadence.plans.star import build_songplays, build_songs
from cadence.sources import tables
from cadence.sources.store import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:6]}"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replace_and_failed_write_keeps_old_version(spark, store):
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    failing = spark.range(4).select(F.raise_error(F.lit("boom")).cast("long").alias("id"))
    with pytest.raises(Exception, match="boom"):
        store.write("t", failing)
    assert store.read("t").count() == 5


def test_new_session_view_of_store(spark, store):
    store.write("t", spark.range(7))
    fresh = TableStore(spark, store.root, database="cadence_fresh_view")
    assert fresh.read("t").count() == 7


class Stop(Exception):
    pass


def test_restart_finishes_without_doubling(spark, store, sf001):
    lines, files = tables.log_lines(spark, sf001), tables.song_files(spark, sf001)

    def stop_after_songplays(step):
        if step == "songplays":
            raise Stop()

    with pytest.raises(Stop):
        pipeline.run_initial_load(store, lines, files, run_id="r1", after_step=stop_after_songplays)
    assert set(store.finished("r1")) >= {"staging_events", "staging_songs", "songplays"}
    counts = {r.table_name: r.rows for r in pipeline.resume_initial_load(store, lines, files, "r1").collect()}

    other = TableStore(spark, store.root + "-whole")
    whole = {r.table_name: r.rows for r in pipeline.resume_initial_load(other, lines, files, "r2").collect()}
    assert counts == whole
    # Tables finished before the stop were not written again.
    versions = store.commits().where("run_id = 'r1' AND table = 'songplays'").count()
    assert versions == 1


def test_bucketed_fact_to_song_join_has_no_exchange(spark, store, sf001):
    log, cat = tables.listen_log(spark, sf001), tables.song_catalog(spark, sf001)
    facts = pipeline.store_star_table(store, "songplays", build_songplays(log, cat))
    songs = pipeline.store_star_table(store, "songs", build_songs(cat))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = facts.join(songs, "song_id")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_star_jobs_store_colocated_tables(spark, store, sf001):
    from cadence.plans import star

    facts = star.songplays_job(spark, sf001, store)
    songs = star.songs_job(spark, sf001, store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in _plan(facts.join(songs, "song_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_time_range_filter_reaches_the_scan(spark, sf001):
    df = quality.plays_between_job(spark, sf001)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "listen_log" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed
    # Only the needed columns are read.
    assert "userAgent" not in scan.split("ReadSchema: ")[1]


def test_upsert_is_idempotent(spark, sf001):
    from cadence.plans.star import build_users

    target = build_users(tables.listen_log(spark, sf001))
    updates = tables.user_updates(spark, sf001)
    once = pipeline.upsert_users(target, updates)
    twice = pipeline.upsert_users(once, updates)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    updated = updates.select("user_id").distinct().count()
    assert once.join(updates.select("user_id").distinct(), "user_id").count() == updated


def test_large_buckets_are_spread_over_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "spread"), buckets=2)
    rows = spark.range(0, 200_000, 1, 8).select(F.lit("hot").alias("song_id"), F.col("id").alias("start_time"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        facts = store.write("facts", rows, bucket_by="song_id", sort_by="start_time")
    finally:
        spark.conf.set(size, before)
    songs = store.write("songs", spark.createDataFrame([("hot", 1), ("cold", 2)], "song_id string, n int"), bucket_by="song_id")
    assert len(facts.inputFiles()) > 2
    joined = facts.hint("merge").join(songs, "song_id")
    assert joined.count() == 200_000
    assert "Exchange hashpartitioning" not in _plan(joined)


def test_store_keeps_its_bucket_count(spark, tmp_path):
    root = str(tmp_path / "kept")
    TableStore(spark, root, buckets=5).write("a", spark.range(10), bucket_by="id")
    assert TableStore(spark, root).buckets == 5


def test_changed_input_is_a_new_load(spark, tmp_path):
    for value in (3, 5):
        spark.range(value).write.mode("overwrite").parquet(str(tmp_path / "t"))
        now = tables.input_id(spark.read.parquet(str(tmp_path / "t")))
        assert now == tables.input_id(spark.read.parquet(str(tmp_path / "t")))
        assert value == 3 or now != earlier
        earlier = now


def test_adopting_an_old_version_keeps_the_current_one(spark, store):
    store.write("t", spark.range(3), run_id="first")
    store.write("t", spark.range(5))
    assert store.adopt(store.finished("first")["t"]).count() == 3
    assert store.read("t").count() == 5
