"""Folders of JSON files give the same rows as the tables that hold their text."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from cadence.schemas import LOG_FIELDS
from cadence.sources import tables


def test_log_and_song_folders(spark, tmp_path):
    # Lines made up for this test, one of them cut off.
    day = tmp_path / "logs" / "2018" / "11"
    day.mkdir(parents=True)
    (day / "a.json").write_text('{"page": "Home"}\n\n{"page": "Ab\n', encoding="utf-8")
    (day / "b.json").write_text('{"artist": "Ö"}', encoding="utf-8")
    (day / "notes.txt").write_text("not a log")
    rows = tables.log_folder(spark, str(tmp_path / "logs")).collect()
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in rows)
    assert got == [("a.json", 1, '{"page": "Home"}'), ("a.json", 3, '{"page": "Ab'), ("b.json", 1, '{"artist": "Ö"}')]

    songs = tmp_path / "songs"
    songs.mkdir()
    (songs / "s.json").write_text('{\n "title": "T"\n}')
    assert [r.body for r in tables.song_folder(spark, str(songs)).collect()] == ['{\n "title": "T"\n}']


def test_a_large_log_file_is_read_in_blocks(spark, tmp_path):
    # Lines made up for this test.
    lines = [f'{{"page": "{"x" * (i % 70)}", "n": {i}}}' if i % 10 else "" for i in range(1, 5001)]
    (tmp_path / "a.json").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "b.json").write_text("\n".join(lines[:30]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        log = tables.log_folder(spark, str(tmp_path))
        got = {(r.file_name[-6:], r.line_no): r.line for r in log.collect()}
        tasks = log.where("file_name LIKE '%a.json'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a.json", i): line for i, line in enumerate(lines, 1) if line}
    assert got == want | {("b.json", i): line for i, line in enumerate(lines[:30], 1) if line}
    assert tasks > 1


def made_up_tree(root, songs: dict[str, str]) -> tuple[str, str, str]:
    """Folders of made-up log and catalog files, and a mapping file that finds the session under another key."""
    files = {
        "feed/logs/2018/11/a.json": '{"page": "Home", "deep": {"sid": 7}}\n{"page": "Home", "ts": 1.5}\n',
        "feed/logs/b.json": '{"page": "Ab\n{"userId": "x"}\n',
        "feed/logs/2018/empty.json": "",
        "mapping.json": json.dumps({"jsonpaths": ["$.deep.sid" if n == "session_id" else f"$.{n}" for n, _ in LOG_FIELDS]}),
    } | {f"feed/songs/{name}": text for name, text in songs.items()}
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return str(root / "feed/logs"), str(root / "feed/songs"), str(root / "mapping.json")
