"""Peaks of listeners against counting every second, and forecasts that later plays can't change."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cadence.plans.demand import FORECAST_WEEK, forecast_artist_plays, forecast_artist_plays_job, peak_concurrent_listeners
from cadence.sources import tables
from tests.conftest import data_root

LOG = "page string, userId int, ts long, length double"


def test_peaks_equal_counting_every_second(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(1500):
        user = rng.choice([1, 1, 1, *range(2, 30), None])
        length = rng.choice([None, 0.0, -3.0, float("nan"), float("inf"), 0.4, 240.0, 199.5, 9000.25])
        rows.append((rng.choice(["NextSong"] * 9 + ["Home"]), user, rng.randrange(0, 3 * 86_400_000), length))
    rows += [("NextSong", 50, 86_400_000 - 1, 300.0), ("NextSong", 51, 5 * 86_400_000, 1e12), ("NextSong", 51, 7 * 86_400_000, 1.0)]
    running: dict = {}
    days = set()
    for page, user, ts, length in rows:
        if page == "NextSong" and user is not None and length is not None and 0 < length < float("inf"):
            days.add(ts // 86_400_000)
            second = ts // 1000
            while second < min(ts // 1000 + length, 8 * 86_400):
                running.setdefault(second, set()).add(user)
                second += 1
    want = set()
    for day in days:
        n, before = max((len(users), -s) for s, users in running.items() if s // 86_400 == day)
        at = datetime(1970, 1, 1) + timedelta(seconds=-before)
        want.add((at.date(), n, at))
    got = [tuple(r) for r in peak_concurrent_listeners(spark.createDataFrame(rows, LOG)).collect()]
    assert set(got) == want and len(got) == len(want)
    assert peak_concurrent_listeners(spark.createDataFrame([], LOG)).count() == 0


def test_later_plays_change_no_forecast(spark, sf001):
    log, catalog = tables.listen_log(spark, sf001), tables.song_catalog(spark, sf001)
    start = (FORECAST_WEEK - datetime(1970, 1, 1).date()).days * 86_400_000
    whole = {r.artist_id: r for r in forecast_artist_plays(log, catalog).collect()}
    before = {r.artist_id: r for r in forecast_artist_plays(log.where(F.col("ts") < start), catalog).collect()}
    assert {a: round(r.forecast, 9) for a, r in whole.items()} == {a: round(r.forecast, 9) for a, r in before.items()}
    assert sum(r.plays for r in whole.values()) > 0 and all(r.plays == 0 for r in before.values())


def test_forecasts_beat_repeating_the_last_week(spark):
    folder = f"{data_root()}/sf0.1"  # the one with more than 1,000 artists, so chance hardly matters
    log, catalog = tables.listen_log(spark, folder), tables.song_catalog(spark, folder)
    repeated = forecast_artist_plays(log, catalog, weeks=1)
    error = lambda df: df.agg(F.sum(F.abs(F.col("forecast") - F.col("plays")))).first()[0]
    assert error(forecast_artist_plays_job(spark, folder)) < 0.9 * error(repeated)
