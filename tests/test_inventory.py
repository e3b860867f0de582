"""Catalog DDL, appends with constraints and JSONPaths mapping."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F
from cadence.sources import ddl


def test_create_append_drop(spark, tmp_path):
    db = f"ddl_{uuid.uuid4().hex[:6]}"
    ddl.create_tables(spark, db, str(tmp_path / db))
    with pytest.raises(Exception):
        ddl.create_tables(spark, db, str(tmp_path / db))
    songs = spark.createDataFrame([("S1", "Alpha", "A1", 2001, 200.0)], "song_id string, title string, artist_id string, year int, duration double")
    ddl.append_rows(songs, db, "songs")
    ddl.append_rows(songs, db, "songs")
    assert spark.table(f"{db}.songs").count() == 2
    bad = songs.withColumn("artist_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="must not be NULL"):
        ddl.append_rows(bad, db, "songs")
    assert spark.table(f"{db}.songs").count() == 2
    ddl.drop_tables(spark, db)
    ddl.drop_tables(spark, db)
    assert not spark.catalog.tableExists(f"{db}.songs")
