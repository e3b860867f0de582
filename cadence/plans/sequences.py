"""Timeline reports: sessions by inactivity, level changes, skips, ratings, playlist adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.sequences import attribute_to_previous, next_in_group, previous_values, split_by_gap
from cadence.operators.facts import has_user, is_play
from cadence.sources import tables

INACTIVITY_MS = 1_800_000


def sessions_by_inactivity(log: DataFrame, gap_ms: int = INACTIVITY_MS) -> DataFrame:
    """Each user's rows re-cut into sessions at gaps of more than ``gap_ms``."""
    rows = log.where(F.col("userId").isNotNull()).select("userId", "ts", "page")
    cut = split_by_gap(rows, "userId", "ts", gap_ms)
    return cut.groupBy(F.col("userId").alias("user_id"), "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).cast("long").alias("actions"),
        F.count_if(is_play()).cast("long").alias("plays"),
    )


def level_transitions(log: DataFrame) -> DataFrame:
    """Each change of a user's level between consecutive actions."""
    rows = log.where(F.col("userId").isNotNull() & F.col("level").isNotNull()).select(
        "userId", "ts", "session_id", "itemInSession", "level"
    )
    prev = previous_values(rows, "userId", ["ts", "session_id", "itemInSession", "level"], ["level"])
    return prev.where(F.col("_prev_level").isNotNull() & (F.col("_prev_level") != F.col("level"))).select(
        F.col("userId").alias("user_id"),
        F.col("ts").alias("changed_at"),
        F.col("_prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def skipped_plays(log: DataFrame) -> DataFrame:
    """Per logged (song, artist): plays with a next action, skips and skip rate.

    A play is skipped when the session's next action came more than a
    second before the track's logged length had elapsed.
    """
    nxt = next_in_group(log, "session_id", "itemInSession", "ts", ("_next_item", "_next_ts"))
    played = log.where(is_play() & F.col("length").isNotNull()).select(
        "session_id", "itemInSession", "ts", "length", "song", "artist"
    )
    joined = played.join(
        nxt.select("session_id", "itemInSession", "_next_ts").where(F.col("_next_ts").isNotNull()),
        ["session_id", "itemInSession"],
    )
    skipped = (F.col("_next_ts") - F.col("ts")) < (F.lit(1000) * F.col("length") - F.lit(1000))
    return (
        joined.groupBy("song", "artist")
        .agg(
            F.count(F.lit(1)).cast("long").alias("plays"),
            F.count_if(skipped).cast("long").alias("skips"),
        )
        .withColumn("skip_rate", (F.col("skips") / F.col("plays")).cast("double"))
    )


def _attributed(log: DataFrame, pages: list[str]) -> DataFrame:
    """Actions on ``pages`` with the (song, artist) of the latest earlier play."""
    actions = log.where(F.col("page").isin(pages)).select("session_id", "itemInSession", "page")
    anchors = (
        log.where(is_play())
        .select("session_id", "itemInSession", "song", "artist")
        .dropDuplicates(["session_id", "itemInSession"])
    )
    return attribute_to_previous(
        actions,
        anchors,
        "session_id",
        "itemInSession",
        F.struct(F.lit(True).alias("found"), "song", "artist"),
        "play",
    ).where(F.col("play").isNotNull())


def song_ratings(log: DataFrame) -> DataFrame:
    """Per logged (song, artist) of plays: plays, thumbs up/down attributed, score."""
    rated = (
        _attributed(log, ["ThumbsUp", "ThumbsDown"])
        .groupBy(F.col("play.song").alias("song"), F.col("play.artist").alias("artist"))
        .agg(
            F.count_if(F.col("page") == "ThumbsUp").alias("ups"),
            F.count_if(F.col("page") == "ThumbsDown").alias("downs"),
        )
    )
    played = log.where(is_play()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).cast("long").alias("plays")
    )
    joined = played.join(
        rated,
        played["song"].eqNullSafe(rated["song"]) & played["artist"].eqNullSafe(rated["artist"]),
        "left",
    )
    ups = F.coalesce(rated["ups"], F.lit(0)).cast("long")
    downs = F.coalesce(rated["downs"], F.lit(0)).cast("long")
    return joined.select(
        played["song"], played["artist"], "plays", ups.alias("ups"), downs.alias("downs"),
        (ups - downs).alias("score"),
    )


def playlist_adds_per_song(log: DataFrame) -> DataFrame:
    """Per logged (song, artist): playlist adds attributed to its plays."""
    return (
        _attributed(log, ["AddToPlaylist"])
        .groupBy(F.col("play.song").alias("song"), F.col("play.artist").alias("artist"))
        .agg(F.count(F.lit(1)).cast("long").alias("adds"))
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def sessions_by_inactivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_by_inactivity(tables.listen_log(spark, data_dir))


def level_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_transitions(tables.listen_log(spark, data_dir))


def skipped_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return skipped_plays(tables.listen_log(spark, data_dir))


def song_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_ratings(tables.listen_log(spark, data_dir))


def playlist_adds_per_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return playlist_adds_per_song(tables.listen_log(spark, data_dir))


# ---------------------------------------------------------------- SQL of the same results

SESSIONS_BY_INACTIVITY_SQL = """
WITH r AS (SELECT userId, ts, page,
                  CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                         OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000
                       THEN 1 ELSE 0 END AS s
           FROM listen_log WHERE userId IS NOT NULL),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM r)
SELECT userId AS user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS actions, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM n GROUP BY 1, 2
"""

LEVEL_TRANSITIONS_SQL = """
WITH r AS (SELECT userId, ts, level,
                  lag(level) OVER (PARTITION BY userId ORDER BY ts, session_id, itemInSession, level) AS prev
           FROM listen_log WHERE userId IS NOT NULL AND level IS NOT NULL)
SELECT userId AS user_id, ts AS changed_at, prev AS from_level, level AS to_level
FROM r WHERE prev IS NOT NULL AND prev <> level
"""

SKIPPED_PLAYS_SQL = """
WITH items AS (SELECT session_id, itemInSession, min(ts) AS ts FROM listen_log GROUP BY 1, 2),
nx AS (SELECT session_id, itemInSession, lead(ts) OVER (PARTITION BY session_id ORDER BY itemInSession) AS next_ts
       FROM items),
p AS (SELECT l.song, l.artist, l.ts, l.length, nx.next_ts FROM listen_log l
      JOIN nx ON nx.session_id = l.session_id AND nx.itemInSession = l.itemInSession
      WHERE l.page = 'NextSong' AND l.length IS NOT NULL AND nx.next_ts IS NOT NULL)
SELECT song, artist, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE next_ts - ts < 1000 * length - 1000) AS BIGINT) AS skips,
       count(*) FILTER (WHERE next_ts - ts < 1000 * length - 1000) / count(*) AS skip_rate
FROM p GROUP BY song, artist
"""

_RATED = """
plays AS (SELECT DISTINCT ON (session_id, itemInSession) session_id, itemInSession, song, artist
          FROM listen_log WHERE page = 'NextSong'),
acts AS (SELECT session_id, itemInSession, page FROM listen_log WHERE page IN ({pages})),
att AS (SELECT a.page, p.song, p.artist FROM acts a
        ASOF JOIN plays p ON a.session_id = p.session_id AND a.itemInSession > p.itemInSession)
"""

SONG_RATINGS_SQL = f"""
WITH {_RATED.format(pages="'ThumbsUp', 'ThumbsDown'")},
r AS (SELECT song, artist, count(*) FILTER (WHERE page = 'ThumbsUp') AS ups,
             count(*) FILTER (WHERE page = 'ThumbsDown') AS downs FROM att GROUP BY song, artist),
pl AS (SELECT song, artist, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY song, artist)
SELECT pl.song, pl.artist, CAST(pl.plays AS BIGINT) AS plays,
       CAST(coalesce(r.ups, 0) AS BIGINT) AS ups, CAST(coalesce(r.downs, 0) AS BIGINT) AS downs,
       CAST(coalesce(r.ups, 0) - coalesce(r.downs, 0) AS BIGINT) AS score
FROM pl LEFT JOIN r ON pl.song IS NOT DISTINCT FROM r.song AND pl.artist IS NOT DISTINCT FROM r.artist
"""

PLAYLIST_ADDS_PER_SONG_SQL = f"""
WITH {_RATED.format(pages="'AddToPlaylist'")}
SELECT song, artist, CAST(count(*) AS BIGINT) AS adds FROM att GROUP BY song, artist
"""
