"""Stored tables that change: appended batches, upserts, erasure, constraints, join coverage."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadence.plans import pipeline
from cadence.plans.star import build_songplays
from cadence.schemas import STAR_REQUIRED, STAR_WIDTHS
from cadence.sources import tables
from cadence.sources.store import TableStore


def files(df) -> set[str]:
    return set(df.inputFiles())


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_append_keeps_files_and_ids_stay_unique(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), buckets=2)
    one = spark.createDataFrame([("a", 1)], "k string, t int").withColumn("id", F.lit(None).cast("long"))
    store.write("facts", one, bucket_by="k", sort_by="t", identity="id")
    assert [r.id for r in store.read("facts").collect()] == [0]
    first = files(store.read("facts"))
    grown = store.append("facts", one.union(one), identity="id")
    assert first < files(grown) and grown.count() == 3
    assert grown.select("id").distinct().count() == 3
    again = store.append("facts", one.where("false"), identity="id")
    assert files(again) == files(grown)
    assert store.current("facts")["rows"] == 3
    # A session that starts later sees the same files.
    assert files(TableStore(spark, store.root, database="cadence_later").read("facts")) == files(grown)


def test_a_repeated_batch_adds_nothing_and_old_files_stay(spark, tmp_path, sf001):
    store = TableStore(spark, str(tmp_path / "s"))
    lines = tables.log_lines(spark, sf001)
    early = F.col("file_name") < "log_data/2018/12"
    pipeline.run_initial_load(store, lines.where(early), tables.song_files(spark, sf001))
    names = ["songplays", "time", "staging_events"]
    before = {n: files(store.read(n)) for n in names}
    facts = pipeline.apply_log_increment(store, lines.where(~early), run_id="batch")
    count = facts.count()
    assert all(before[n] <= files(store.read(n)) for n in names)
    assert facts.select("songplay_id").distinct().count() == count == store.current("songplays")["rows"]
    assert pipeline.apply_log_increment(store, lines.where(~early), run_id="batch").count() == count


PROFILE = "user_id int, first_name string, last_name string, gender string, level string"


def test_upsert_writes_only_slices_with_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), buckets=16)
    users = [(i, f"n{i}", "L", None, "free") for i in range(200)] + [(7, "other", "L", "F", "paid")]
    store.write("users", spark.createDataFrame(users, PROFILE), slice_by="user_id")
    before = files(store.read("users"))
    updates = spark.createDataFrame(
        [
            (3, 7, "old", "X", "F", "free", 1), (9, 7, "new", " X", None, "paid", 2), (8, 7, "tie", "X", "F", "free", 2),
            (9, 7, "new", " X", None, "paid", 2), (1, 999, None, "N", "M", "paid", 1), (2, 5, "n5", "L", None, "free", 5),
        ],
        "update_id long, user_id int, first_name string, last_name string, gender string, level string, at long",
    ).withColumn("updated_at", F.timestamp_seconds("at").cast("timestamp_ntz"))
    after = pipeline.upsert_stored_users(store, updates)
    want = [u for u in users if u[0] != 7] + [(7, "new", " X", None, "paid"), (999, None, "N", "M", "paid")]
    assert rows(after) == sorted(want, key=str)
    kept = before & files(after)
    assert len(before) - 2 <= len(kept) < len(before)
    # Users 7 and 999 changed; user 5 and a second run don't.
    now = files(after)
    assert files(pipeline.upsert_stored_users(store, updates.orderBy("update_id"))) == now
    assert store.current("users")["rows"] == len(want)


def test_load_then_upsert_equals_upserting_the_loaded_users(spark, tmp_path, sf001):
    store = TableStore(spark, str(tmp_path / "s"))
    updates = tables.user_updates(spark, sf001)
    users = pipeline.load_then_upsert(store, tables.log_lines(spark, sf001), tables.song_files(spark, sf001), updates)
    loaded = store.version(store.commits().where("table = 'users'").orderBy("version").first().asDict())
    assert rows(users) == rows(pipeline.upsert_users(loaded, updates))
    assert store.commits().where("table != 'users'").groupBy("table").count().where("count > 1").isEmpty()


@pytest.fixture(scope="module")
def complete(spark, odd):
    """The odd rows without plays that lack a user, which no fact table takes."""
    log = tables.listen_log(spark, odd)
    return log.where("page != 'NextSong' OR userId IS NOT NULL"), tables.song_catalog(spark, odd)


def test_erased_users_leave_no_trace(spark, tmp_path, complete):
    log, catalog = complete
    store = TableStore(spark, str(tmp_path / "s"))
    store.switch(store.stage("staging_events", log), store.stage("staging_songs", catalog))
    pipeline.write_star_layout(store, log, catalog)
    gone = pipeline.cancelled_users(store.read("staging_events"))
    ids = [r.user_id for r in gone.collect()]
    facts, songs = store.read("songplays").where(~F.col("user_id").isin(ids)), files(store.read("songs"))
    facts = rows(facts)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in pipeline.erase_users(store, gone).collect()}

    rest = log.where(~F.coalesce(F.col("userId").isin(ids), F.lit(False)))
    clean = TableStore(spark, str(tmp_path / "clean"))
    clean.switch(clean.stage("staging_events", rest), clean.stage("staging_songs", catalog))
    pipeline.write_star_layout(clean, rest, catalog)
    for name in pipeline.ALL_TABLES:
        kept, want = store.read(name), clean.read(name)
        assert rows(kept.drop("songplay_id")) == rows(want.drop("songplay_id")), name
        assert report[name][1] == want.count()
    assert ids and report["songplays"][0] > report["songplays"][1] and rows(store.read("songplays")) == facts
    assert files(store.read("songs")) == songs
    # No file below the store, of whatever version, holds an erased user.
    for name, key in pipeline.USER_KEYS.items():
        for path in Path(store.root, name).rglob("*.parquet"):
            df = spark.read.parquet(str(path))
            assert key not in df.columns or df.where(F.col(key).isin(ids)).isEmpty()
    again = pipeline.erase_users(store, spark.createDataFrame([(i,) for i in ids], "user_id int"))
    assert all(r.rows_before == r.rows_after for r in again.collect())


def test_a_snapshot_holds_one_moment(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    store.switch(store.stage("a", spark.range(2)), store.stage("b", spark.range(2)))
    new = [store.stage("a", spark.range(5)), store.stage("b", spark.range(5))]
    seen = store.snapshot(["a", "b"])
    store.switch(*new)
    assert [df.count() for df in seen.values()] == [2, 2]
    assert [df.count() for df in store.snapshot(["a", "b"]).values()] == [5, 5]
    assert store.commits().select(F.input_file_name()).distinct().count() == 2


def test_only_clean_tables_are_published(spark, tmp_path, odd):
    store = TableStore(spark, str(tmp_path / "s"))
    log, catalog = tables.listen_log(spark, odd), tables.song_catalog(spark, odd)
    report = {tuple(r)[:3]: r.rows for r in pipeline.store_clean_star(store, log, catalog).collect()}
    star = {
        "songplays": build_songplays(log, catalog, require_user=False),
        "users": pipeline.build_users(log),
        "songs": pipeline.build_songs(catalog),
        "artists": pipeline.build_artists(catalog),
    }
    want = {}
    for name, df in star.items():
        for row in df.collect():
            for c in STAR_REQUIRED[name]:
                if row[c] is None:
                    want[name, c, "required"] = want.get((name, c, "required"), 0) + 1
            for c, width in STAR_WIDTHS[name].items():
                if row[c] is not None and len(row[c].encode()) > width:
                    want[name, c, "width"] = want.get((name, c, "width"), 0) + 1
    assert report == want and ("songplays", "user_id", "required") in want
    published = {r.table for r in store.commits().collect()}
    assert published == set(pipeline.STAR_TABLES) - {k[0] for k in want}


def test_join_coverage_equals_the_joins(spark, tmp_path, complete):
    store = TableStore(spark, str(tmp_path / "s"))
    pipeline.write_star_layout(store, *complete)
    facts = store.read("songplays")
    for r in pipeline.star_join_coverage(store).collect():
        key = pipeline.DIMENSION_KEYS[r.dimension]
        dimension = store.read(r.dimension).select(key)
        assert r.facts == facts.count()
        assert r.unmatched == facts.join(dimension, key, "left_anti").count()
        assert r.joined_rows == facts.join(dimension, key).count()
        assert r.multiplied == facts.join(dimension.groupBy(key).count().where("count > 1"), key, "left_semi").count()


def test_a_small_dimension_of_several_folders_is_broadcast(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), buckets=4)
    store.write("users", spark.range(50).select(F.col("id").cast("int").alias("user_id")), slice_by="user_id")
    facts = spark.range(100_000).select((F.col("id") % 60).cast("int").alias("user_id"))
    plan = lambda: facts.join(store.read("users"), "user_id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan()
    # One that has outgrown the session's limit is not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in plan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
