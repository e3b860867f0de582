"""Streams over files that arrive in batches, restarted from their checkpoints."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.operators.facts import match_catalog
from cadence.plans.sequences import sessions_by_inactivity
from cadence.schemas import LOG_SCHEMA
from cadence.sources import tables
from cadence.sources.store import TableStore
from cadence.streaming import jobs as streams
from cadence.streaming.log_load import LogLoadSink, line_files, run_log_load_stream, stream_load_activity_log_job
from cadence.streaming.runner import KeyedUpsertSink, stream_source
from cadence.streaming.state import merge_sessions


def _split(src_file: str, folder, prefix: str, parts: int) -> list[str]:
    """Write a table's rows, in stored order, as ``parts`` files; return their paths."""
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"{prefix}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto):
    for p in paths[:upto]:
        target = folder / p.name
        if not target.exists():
            target.write_bytes(p.read_bytes())


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _log_files(spark, folder):
    return stream_source(spark, str(folder), LOG_SCHEMA, "listen_log*.parquet", max_files_per_trigger=1)


@pytest.fixture()
def arriving(tmp_path, sf001):
    pending = tmp_path / "pending"
    pending.mkdir()
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    log_parts = _split(f"{sf001}/listen_log.parquet", pending, "listen_log", 3)
    line_parts = _split(f"{sf001}/log_lines.parquet", pending, "log_lines", 3)
    return pending, incoming, log_parts, line_parts


def test_songplays_restart_exactly_once(spark, sf001, arriving, tmp_path):
    _, incoming, log_parts, _ = arriving
    catalog = tables.song_catalog(spark, sf001)
    sink, ck = str(tmp_path / "facts"), str(tmp_path / "ck-facts")
    _stage(log_parts, incoming, 1)
    streams.run_appending(streams.songplay_stream(_log_files(spark, incoming), catalog), sink, ck)
    _stage(log_parts, incoming, 3)
    got = streams.run_appending(streams.songplay_stream(_log_files(spark, incoming), catalog), sink, ck)
    batch = streams.songplay_stream(tables.listen_log(spark, sf001), catalog)
    assert _rows(got) == _rows(batch)


def test_dedup_restart(spark, sf001, arriving, tmp_path):
    _, incoming, log_parts, _ = arriving
    sink, ck = str(tmp_path / "dedup"), str(tmp_path / "ck-dedup")
    for upto in (1, 2, 3):
        _stage(log_parts, incoming, upto)
        got = streams.run_appending(streams.dedup_stream(_log_files(spark, incoming)), sink, ck)
    assert _rows(got) == _rows(tables.listen_log(spark, sf001).distinct())


def test_hourly_counts_and_sessions_with_late_rows(spark, sf001, arriving, tmp_path):
    _, incoming, log_parts, _ = arriving
    catalog = tables.song_catalog(spark, sf001)
    store = TableStore(spark, str(tmp_path / "stream-store"))
    hourly = KeyedUpsertSink(store, "hourly", ["artist_id", "window_start"])
    sessions = KeyedUpsertSink(store, "sessions", ["user_id", "start_ts"], superseded=streams._sessions_overlap)
    for upto in (1, 2, 3):
        _stage(log_parts, incoming, upto)
        log = _log_files(spark, incoming)
        streams.run_upserting(streams.artist_plays_hourly_stream(log, catalog), hourly, str(tmp_path / "ck-h"))
        log = _log_files(spark, incoming)
        streams.run_upserting(streams.session_windows_stream(log), sessions, str(tmp_path / "ck-s"))
        if upto == 2:
            # Fold the batches so far into a base; later batches merge over it.
            hourly.compact()
            sessions.compact()
    full = tables.listen_log(spark, sf001)
    expected = (
        match_catalog(full, catalog, ["ts"], ["artist_id"])
        .groupBy("artist_id", F.timestamp_add("HOUR", F.floor(F.col("ts") / 3_600_000).cast("long"),
                                               F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("window_start"))
        .agg(F.count(F.lit(1)).cast("long").alias("plays"))
    )
    assert _rows(hourly.read()) == _rows(expected)
    batch_sessions = sessions_by_inactivity(full).drop("session_no")
    assert _rows(sessions.read().select(*batch_sessions.columns)) == _rows(batch_sessions)


def test_log_load_stream_stops_at_budget(spark, tmp_path):
    # Deliberately broken lines, made up for the test.
    folder = tmp_path / "bad"
    folder.mkdir()
    rows = [("log_data/2018/11/2018-11-01-events-000.json", i, "{") for i in range(250)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(1).write.parquet(
        str(folder / "lines")
    )
    store = TableStore(spark, str(tmp_path / "bad-store"))
    for _ in range(2):  # a restart fails again
        with pytest.raises(RuntimeError, match="rejected 250"):
            run_log_load_stream(line_files(spark, str(folder / "lines")), store, str(tmp_path / "ck-bad"))
    assert LogLoadSink(store).total_rejects() == 250


def test_merge_sessions_bridges_late_rows():
    gap = 1_800_000
    sessions = merge_sessions([], [(0, 1), (1_000_000, 0), (4_000_000, 1)], gap)
    assert sessions == [[0, 1_000_000, 2, 1], [4_000_000, 4_000_000, 1, 1]]
    # A late row within the gap of both sessions merges them.
    assert merge_sessions(sessions, [(2_500_000, 0)], gap) == [[0, 4_000_000, 4, 2]]
    # Exactly the gap keeps rows together; one millisecond more splits.
    assert len(merge_sessions([], [(0, 0), (gap, 0)], gap)) == 1
    assert len(merge_sessions([], [(0, 0), (gap + 1, 0)], gap)) == 2


def test_sessions_over_consecutive_batches(spark, sf001, tmp_path):
    """Files in time order, one a batch: the watermark moves on and closes sessions between batches."""
    log = tables.listen_log(spark, sf001)
    rows = pq.read_table(f"{sf001}/listen_log.parquet").sort_by("ts")
    step = -(-rows.num_rows // 6)
    (tmp_path / "log").mkdir()
    for i in range(6):
        path = tmp_path / "log" / f"listen_log-{i}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))  # streams take files by time of change
    stream = _log_files(spark, tmp_path / "log")
    sink = KeyedUpsertSink(
        TableStore(spark, str(tmp_path / "tables")), "sessions", ["user_id"], superseded=streams._sessions_overlap, compact_every=4
    )
    got = streams.run_upserting(streams.session_windows_stream(stream), sink, str(tmp_path / "ck"))
    expected = sessions_by_inactivity(log).drop("session_no")
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_new_checkpoint_adds_to_an_existing_store(spark, tmp_path):
    sink = KeyedUpsertSink(TableStore(spark, str(tmp_path / "tables")), "latest", ["id"])
    for run, value in enumerate(["old", "new"]):
        folder = str(tmp_path / f"in-{run}")
        spark.createDataFrame([(1, value), (run + 2, value)], "id int, value string").coalesce(1).write.parquet(folder)
        rows = spark.readStream.schema("id int, value string").parquet(folder)
        got = streams.run_upserting(rows, sink, str(tmp_path / f"ck-{run}"))
    assert _rows(got) == [(1, "new"), (2, "old"), (3, "new")]


JOBS = [
    streams.stream_songplays_job,
    streams.stream_dedup_log_job,
    streams.stream_artist_plays_hourly_job,
    streams.stream_error_rate_hourly_job,
    streams.stream_session_windows_job,
    streams.stream_latest_user_profile_job,
    streams.stream_top_songs_daily_job,
    stream_load_activity_log_job,
]


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The input tables, each stored as a folder of part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("listen_log", "song_catalog", "user_updates", "log_lines"):
        tables.read_table(spark, sf001, name).repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_stored_as_folders_and_restart(spark, sf001, folders, tmp_path, job):
    expected = _rows(job(spark, sf001))
    state = str(tmp_path / "state")
    assert _rows(job(spark, folders, state)) == expected
    assert _rows(job(spark, folders, state)) == expected  # nothing new has arrived
