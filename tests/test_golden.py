"""Edge cases of the star builders on a small hand-made log and catalog.

The rows are made up for the test.  The session time zone of the test
session is not UTC, so results must not depend on it.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.plans.star import build_artists, build_songplays, build_songs, build_time, build_users
from cadence.schemas import CATALOG_SCHEMA, LOG_COLUMNS, LOG_SCHEMA


def _ms(text: str) -> int:
    t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _log_row(user, ts, page, level, song, artist):
    row = dict.fromkeys(LOG_COLUMNS)
    row.update(userId=user, ts=_ms(ts), page=page, level=level, song=song, artist=artist)
    row.update(auth="Logged In", itemInSession=0, method="PUT", session_id=1, status=200)
    return tuple(row[c] for c in LOG_COLUMNS)


EVENTS = [
    (1, "2018-11-01 20:57:10.100", "NextSong", "free", "Alpha", "Ann"),
    (1, "2018-11-01 20:57:10.900", "NextSong", "paid", "Alpha", "Ann"),
    (2, "2018-11-02 12:00:00", "NextSong", "free", "Beta", "Bo"),
    (2, "2018-11-03 12:00:00", "Logout", "free", None, None),
    (3, "2018-11-04 00:00:00", "NextSong", "free", "Alpha", "Ann"),
    (3, "2018-11-04 00:00:00", "NextSong", "paid", "alpha", "Ann"),
    (None, "2018-11-05 00:00:00", "Home", "free", None, None),
    (4, "2018-12-31 23:59:59.500", "NextSong", "paid", "Gamma", "Cy"),
    (4, "2018-12-31 23:59:59.500", "NextSong", "paid", "Gamma", "Cy"),
    (5, "2018-11-05 00:00:00", "NextSong", "free", None, None),
]

CATALOG = [
    ("S1", "Alpha", "A1", "Ann", "Oslo", 2001),
    ("S2", "Beta", "A2", "Bo", "Rome", 0),
    ("S3", "Beta", "A2", "Bo", "Pisa", 0),
    ("S4", "Gamma", "A3", "Cy", None, None),
    ("S5", "Delta", "A1", "Ann B.", "Bergen", 2005),
    ("S5", "Delta", "A1", "Ann B.", "Bergen", 2005),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([_log_row(*e) for e in EVENTS], LOG_SCHEMA)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(1, a, None, None, loc, name, sid, title, 200.0, year) for sid, title, a, name, loc, year in CATALOG]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_songplays_fan_out_and_case(log, catalog):
    facts = build_songplays(log, catalog).collect()
    pairs = sorted((r.user_id, r.song_id) for r in facts)
    assert pairs == [(1, "S1"), (1, "S1"), (2, "S2"), (2, "S3"), (3, "S1"), (4, "S4"), (4, "S4")]
    assert len({r.songplay_id for r in facts}) == 7


def test_songplays_floor_to_second_in_utc(log, catalog):
    times = {r.start_time for r in build_songplays(log, catalog).where("user_id = 1").collect()}
    assert times == {dt.datetime(2018, 11, 1, 20, 57, 10)}


def test_users_last_action_and_ties(log):
    rows = sorted((r.user_id, r.level) for r in build_users(log).collect())
    assert rows == [(1, "paid"), (3, "free"), (3, "paid"), (4, "paid"), (5, "free")]


def test_songs_keep_repeats(catalog):
    assert build_songs(catalog).count() == 6


def test_artists_greatest_year_profiles(catalog):
    rows = sorted((r.artist_id, r.name, r.location) for r in build_artists(catalog).collect())
    assert rows == [("A1", "Ann B.", "Bergen"), ("A2", "Bo", "Pisa"), ("A2", "Bo", "Rome")]


def test_time_calendar_parts(log, catalog):
    rows = sorted(
        (r.hour, r.day, r.week, r.month, r.year, r.weekday)
        for r in build_time(build_songplays(log, catalog)).collect()
    )
    assert rows == sorted(
        [(20, 1, 44, 11, 2018, 1), (12, 2, 44, 11, 2018, 1), (0, 4, 44, 11, 2018, 0), (23, 31, 1, 12, 2018, 1)]
    )


def test_fact_without_user_fails_the_write(spark, catalog, tmp_path):
    bad = spark.createDataFrame([_log_row(None, "2018-11-01 00:00:00", "NextSong", "free", "Alpha", "Ann")], LOG_SCHEMA)
    with pytest.raises(Exception, match="must not be NULL"):
        build_songplays(bad, catalog).write.parquet(str(tmp_path / "facts"))
