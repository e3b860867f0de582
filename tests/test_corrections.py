"""Cases that once went wrong: clean increments, pruned checks, digit strings, samples, restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from cadence.plans import activity, pipeline, quality
from cadence.sources import tables
from cadence.sources.store import TableStore


def lines(spark, *users):
    """Made-up log lines with the given user ids."""
    row = {"auth": "Logged In", "itemInSession": 0, "level": "free", "method": "PUT", "page": "NextSong", "sessionId": 1, "status": 200, "ts": 1541000000000, "song": "a", "artist": "b"}
    rows = [("log_data/2018/11/2018-11-01-events-000.json", i, json.dumps(row | {"userId": u})) for i, u in enumerate(users, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_an_increment_without_rejects_loads(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    log = tables.log_lines(spark, sf001)
    first = log.where("file_name < 'log_data/2018/12'")
    pipeline.run_initial_load(store, first, tables.song_files(spark, sf001))
    before = store.read("staging_events").count()
    pipeline.apply_log_increment(store, lines(spark, 39))
    assert store.read("staging_events").count() == before + 1


def test_counting_the_constraint_report_fails_too(spark, odd):
    with pytest.raises(PySparkException):
        quality.check_fact_constraints(tables.listen_log(spark, odd), tables.song_catalog(spark, odd)).count()


def test_the_sample_does_not_depend_on_splits(spark, sf01):
    sample = lambda: sorted(map(str, activity.stratified_play_sample(tables.listen_log(spark, sf01)).collect()))
    whole = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sample() == whole and whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
