"""Approximate and sampled jobs checked against exact results within their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cadence.plans import activity, quality, rankings
from cadence.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    return tables.listen_log(spark, sf01), tables.song_catalog(spark, sf01)


def test_artist_reach_estimates(inputs):
    log, cat = inputs
    exact = {r.artist_id: (r.listeners, r.plays) for r in rankings.artist_reach(log, cat).collect()}
    est = {r.artist_id: (r.listeners_est, r.plays) for r in rankings.approx_artist_reach(log, cat).collect()}
    assert set(est) == set(exact)
    close = 0
    for a, (n, plays) in exact.items():
        e, p = est[a]
        assert p == plays
        assert abs(e - n) <= 0.15 * n + 2
        close += abs(e - n) <= max(2, 0.05 * n)
    assert close >= 0.95 * len(exact)


def test_daily_users_estimates(inputs):
    log, _ = inputs
    exact = {r.day: (r.active_users, r.actions) for r in activity.daily_active_users(log).collect()}
    for r in activity.approx_daily_active_users(log).collect():
        n, actions = exact[r.day]
        assert r.actions == actions
        assert abs(r.users_est - n) <= max(2, 0.03 * n)


def test_heavy_hitters(inputs):
    log, cat = inputs
    per = {r.song_id: r.plays for r in rankings.top_songs(log, cat, k=10_000).collect()}
    n = sum(per.values())
    got = {r.song_id: r.plays_est for r in rankings.approx_heavy_hitter_songs(log, cat).collect()}
    for song, plays in per.items():
        if plays >= 0.005 * n:
            assert song in got
        if plays < 0.004 * n:
            assert song not in got
    assert all(abs(got[s] - per[s]) <= 0.001 * n for s in got)


def test_session_length_quantiles(inputs):
    log, _ = inputs
    lengths = sorted(
        r.len for r in log.groupBy("session_id").agg(((F.max("ts") - F.min("ts")) / 1000.0).alias("len")).collect()
    )
    n = len(lengths)
    row = activity.approx_session_length_quantiles(log).first()
    assert row.sessions == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        at_most = sum(1 for x in lengths if x <= v)
        at_least = sum(1 for x in lengths if x >= v)
        assert at_most >= (q - 0.01) * n
        assert at_least >= (1 - q - 0.01) * n


def test_stratified_sample_bounds_and_rerun(inputs):
    log, _ = inputs
    plays = log.where("page = 'NextSong'")
    sample = activity.stratified_play_sample(log)
    counts = {r.level: r["count"] for r in plays.groupBy("level").count().collect()}
    got = {r.level: r["count"] for r in sample.groupBy("level").count().collect()}
    for level, n in counts.items():
        k = got.get(level, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3
    cols = sample.columns
    assert sample.exceptAll(plays.select(*cols)).count() == 0
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(
        map(tuple, activity.stratified_play_sample(log).collect()), key=str
    )


def test_fact_constraints_report_and_failure(spark, inputs, odd):
    log, cat = inputs
    rules = {r.rule: r.facts for r in quality.check_fact_constraints(log, cat).collect()}
    assert all(not r.endswith("_null") for r in rules)
    assert all(v > 0 for v in rules.values())
    odd_log, odd_cat = tables.listen_log(spark, odd), tables.song_catalog(spark, odd)
    with pytest.raises(Exception, match="required fact column is NULL"):
        quality.check_fact_constraints(odd_log, odd_cat).collect()
