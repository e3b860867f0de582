"""Popularity reports over song-play facts: top songs, artists, trends, reach.

Counting reports use :func:`cadence.operators.facts.fact_counts`, which
collapses the log to distinct (song, artist, keys) before the catalog join,
and count before any dimension lookup, so repeated artist or song profiles
never inflate plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.textfn import region_of
from cadence.functions.timefn import epoch_ms_to_timestamp, utc_date, week_start
from cadence.operators.facts import fact_counts
from cadence.operators.topk import top_k, top_k_per_group
from cadence.plans.star import FACTS_CTE
from cadence.sources import tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)


# ---------------------------------------------------------------- top songs / artists


def top_songs(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most-played song_ids, ties by song_id, with catalog labels."""
    per_song = (
        fact_counts(log, catalog, [], ["song_id"])
        .groupBy("song_id")
        .agg(F.sum("facts").cast("long").alias("plays"))
    )
    best = top_k(per_song, k, [F.col("plays").desc(), F.col("song_id").asc()])
    # k is a fixed parameter, so the top-k side has a proven size bound and
    # is broadcast into one aggregate of the catalog's labels.
    labels = catalog.groupBy("song_id").agg(F.min("title").alias("title"), F.min("artist_id").alias("artist_id"))
    return (
        labels.join(F.broadcast(best), "song_id", "inner")
        .select("rank", "song_id", "title", "artist_id", "plays")
        .orderBy("rank")
    )


def top_artists(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most-played artist_ids, ties by artist_id, with their least name."""
    per_artist = (
        fact_counts(log, catalog, [], ["artist_id"])
        .groupBy("artist_id")
        .agg(F.sum("facts").cast("long").alias("plays"))
    )
    best = top_k(per_artist, k, [F.col("plays").desc(), F.col("artist_id").asc()])
    names = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    return (
        names.join(F.broadcast(best), "artist_id", "inner")
        .select("rank", "artist_id", "name", "plays")
        .orderBy("rank")
    )


def top_songs_by_level(log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Per log level (NULL its own group), the k most-played song_ids."""
    per = (
        fact_counts(log, catalog, ["level"], ["song_id"])
        .groupBy("level", "song_id")
        .agg(F.sum("facts").cast("long").alias("plays"))
    )
    return top_k_per_group(
        per, ["level"], k, [F.col("plays").desc(), F.col("song_id").asc()]
    ).select("level", "rank", "song_id", "plays")


def top_artists_weekly(log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Per ISO week (Monday date), the k most-played artist_ids."""
    weekly = log.withColumn("week_start", week_start("ts"))
    per = (
        fact_counts(weekly, catalog, ["week_start"], ["artist_id"])
        .groupBy("week_start", "artist_id")
        .agg(F.sum("facts").cast("long").alias("plays"))
    )
    return top_k_per_group(
        per, ["week_start"], k, [F.col("plays").desc(), F.col("artist_id").asc()]
    ).select("week_start", "rank", "artist_id", "plays")


def artist_popularity_trend(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weekly plays per artist, the week's rank, and change from the prior active week."""
    weekly = log.withColumn("week_start", week_start("ts"))
    per = (
        fact_counts(weekly, catalog, ["week_start"], ["artist_id"])
        .groupBy("artist_id", "week_start")
        .agg(F.sum("facts").cast("long").alias("plays"))
    )
    by_week = Window.partitionBy("week_start").orderBy(F.col("plays").desc())
    by_artist = Window.partitionBy("artist_id").orderBy("week_start")
    prev = F.lag("plays").over(by_artist)
    return per.select(
        "artist_id",
        "week_start",
        "plays",
        F.rank().over(by_week).cast("int").alias("rank"),
        prev.cast("long").alias("prev_plays"),
        (F.col("plays") - prev).cast("long").alias("change"),
    )


# ---------------------------------------------------------------- reach and habits


def artist_reach(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct listeners and plays per artist_id.

    Plays come from pre-counted (song, artist, user) keys; listeners are the
    distinct users of those same keys, so the log is scanned once and only
    its distinct keys meet the catalog.
    """
    per_user = fact_counts(log, catalog, ["userId"], ["artist_id"])
    return per_user.groupBy("artist_id").agg(
        F.countDistinct("userId").cast("long").alias("listeners"),
        F.sum("facts").cast("long").alias("plays"),
    )


def approx_artist_reach(log: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`artist_reach`, with HyperLogLog++ listener estimates.

    A sketch per artist is merged across partitions instead of shuffling
    distinct (artist, user) pairs; relative standard deviation ``rsd``.
    """
    per_user = fact_counts(log, catalog, ["userId"], ["artist_id"])
    return per_user.groupBy("artist_id").agg(
        F.approx_count_distinct("userId", rsd).cast("long").alias("listeners_est"),
        F.sum("facts").cast("long").alias("plays"),
    )


def new_listeners_weekly(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per artist and ISO week, users whose first fact with the artist fell in it."""
    firsts = (
        fact_counts(log.where(F.col("userId").isNotNull()), catalog, ["userId", "ts"], ["artist_id"])
        .groupBy("artist_id", "userId")
        .agg(F.min("ts").alias("first_ts"))
    )
    return (
        firsts.withColumn("week_start", week_start("first_ts"))
        .groupBy("artist_id", "week_start")
        .agg(F.count(F.lit(1)).cast("long").alias("new_listeners"))
    )


def favorite_artist_per_user(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each user's most-played artist_id (ties by least id) and its share."""
    per = (
        fact_counts(log.where(F.col("userId").isNotNull()), catalog, ["userId"], ["artist_id"])
        .groupBy("userId", "artist_id")
        .agg(F.sum("facts").alias("plays"))
    )
    total = Window.partitionBy("userId")
    ranked = top_k_per_group(
        per.withColumn("_total", F.sum("plays").over(total)),
        ["userId"],
        1,
        [F.col("plays").desc(), F.col("artist_id").asc()],
    )
    return ranked.select(
        F.col("userId").alias("user_id"),
        "artist_id",
        F.col("plays").cast("long").alias("plays"),
        (F.col("plays") / F.col("_total")).cast("double").alias("share"),
    )


def repeat_listens(log: DataFrame, catalog: DataFrame, min_plays: int = 5) -> DataFrame:
    """(user, song_id) pairs with at least ``min_plays`` facts, first and last play."""
    per = fact_counts(
        log.where(F.col("userId").isNotNull()), catalog, ["userId", "ts"], ["song_id"]
    ).groupBy("userId", "song_id").agg(
        F.sum("facts").cast("long").alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per.where(F.col("plays") >= min_plays).select(
        F.col("userId").alias("user_id"),
        "song_id",
        "plays",
        epoch_ms_to_timestamp("first_ts").alias("first_play"),
        epoch_ms_to_timestamp("last_ts").alias("last_play"),
    )


def listening_frequency(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user with facts: plays, sessions, active days and plays per day."""
    dated = log.withColumn("_day", utc_date("ts"))
    per = fact_counts(
        dated.where(F.col("userId").isNotNull()), catalog, ["userId", "session_id", "_day"], []
    )
    return per.groupBy("userId").agg(
        F.sum("facts").cast("long").alias("plays"),
        F.countDistinct("session_id").cast("long").alias("sessions"),
        F.countDistinct("_day").cast("long").alias("active_days"),
    ).select(
        F.col("userId").alias("user_id"),
        "plays",
        "sessions",
        "active_days",
        (F.col("plays") / F.col("active_days")).cast("double").alias("plays_per_day"),
    )


def plays_by_artist_location(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts and distinct artist_ids per catalog artist_location (exact text)."""
    per = fact_counts(log, catalog, [], ["artist_location", "artist_id"])
    return per.groupBy("artist_location").agg(
        F.sum("facts").cast("long").alias("plays"),
        F.countDistinct("artist_id").cast("long").alias("artists"),
    )


def plays_by_release_year(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts and distinct song_ids per catalog release year (0 and NULL apart)."""
    per = fact_counts(log, catalog, [], ["year", "song_id"])
    return per.groupBy("year").agg(
        F.sum("facts").cast("long").alias("plays"),
        F.countDistinct("song_id").cast("long").alias("songs"),
    )


def approx_heavy_hitter_songs(log: DataFrame, catalog: DataFrame, share: float = 0.005) -> DataFrame:
    """song_ids holding at least ``share`` of all facts, with their counts.

    The per-song counts are exact: a partial aggregate per task, so the
    shuffle carries one row per (task, distinct key), which stays small at
    any log size; the report is then a filter against the global total.
    """
    per = (
        fact_counts(log, catalog, [], ["song_id"])
        .groupBy("song_id")
        .agg(F.sum("facts").cast("long").alias("plays_est"))
    )
    # The grand total is a scalar subquery: one number, no join.
    total = per.select(F.sum("plays_est")).scalar()
    return per.where(F.col("plays_est") >= F.lit(share) * total).select("song_id", "plays_est")


def artist_monthly_listeners(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per artist_id and UTC calendar month: facts and distinct listeners.

    Feeds monthly dashboards; months are the first day of the month, so a
    fact table partitioned by month answers it from the matching partitions.
    """
    dated = log.withColumn("month", F.trunc(utc_date("ts"), "month"))
    per = fact_counts(dated, catalog, ["month", "userId"], ["artist_id"])
    return per.groupBy("artist_id", "month").agg(
        F.sum("facts").cast("long").alias("plays"),
        F.countDistinct("userId").cast("long").alias("listeners"),
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def artist_location_reach(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per artist with plays, the distinct home regions of its listeners; 0 if none is known."""
    return (
        fact_counts(log, catalog, ["location"], ["artist_id"])
        .groupBy("artist_id")
        .agg(F.countDistinct(region_of("location")).cast("long").alias("regions"))
    )


def listening_cube(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and listeners for every subtotal of week, subscription level and region.

    ``by_week``, ``by_level`` and ``by_region`` tell which of the three a row keeps apart.
    """
    keyed = log.withColumns({"week_start": week_start("ts"), "region": region_of("location")})
    facts = fact_counts(keyed, catalog, ["week_start", "level", "region", "userId"], [])
    # One row for each listener and finest group before rows multiply by the eight ways.
    listeners = facts.groupBy("week_start", "level", "region", "userId").agg(F.sum("facts").alias("facts"))
    return (
        listeners.cube("week_start", "level", "region")
        .agg(
            (F.grouping("week_start") == 0).alias("by_week"),
            (F.grouping("level") == 0).alias("by_level"),
            (F.grouping("region") == 0).alias("by_region"),
            F.sum("facts").cast("long").alias("plays"),
            F.countDistinct("userId").cast("long").alias("listeners"),
        )
        .select("by_week", "by_level", "by_region", "week_start", "level", "region", "plays", "listeners")
    )


def artist_location_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_location_reach(*_inputs(spark, data_dir))


def listening_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_cube(*_inputs(spark, data_dir))


def top_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs(*_inputs(spark, data_dir))


def top_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(*_inputs(spark, data_dir))


def top_songs_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs_by_level(*_inputs(spark, data_dir))


def top_artists_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists_weekly(*_inputs(spark, data_dir))


def artist_popularity_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_popularity_trend(*_inputs(spark, data_dir))


def artist_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_reach(*_inputs(spark, data_dir))


def approx_artist_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_artist_reach(*_inputs(spark, data_dir))


def new_listeners_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_listeners_weekly(*_inputs(spark, data_dir))


def favorite_artist_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favorite_artist_per_user(*_inputs(spark, data_dir))


def repeat_listens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_listens(*_inputs(spark, data_dir))


def listening_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_frequency(*_inputs(spark, data_dir))


def plays_by_artist_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_artist_location(*_inputs(spark, data_dir))


def plays_by_release_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_release_year(*_inputs(spark, data_dir))


def artist_monthly_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_monthly_listeners(*_inputs(spark, data_dir))


def approx_heavy_hitter_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_hitter_songs(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- SQL of the same results

TOP_SONGS_SQL = f"""
WITH {FACTS_CTE},
per AS (SELECT song_id, count(*) AS plays FROM facts GROUP BY song_id),
best AS (SELECT song_id, plays, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM per)
SELECT CAST(b.rank AS INTEGER) AS rank, b.song_id, min(c.title) AS title,
       min(c.artist_id) AS artist_id, CAST(b.plays AS BIGINT) AS plays
FROM best b JOIN song_catalog c ON c.song_id = b.song_id
WHERE b.rank <= 10
GROUP BY b.rank, b.song_id, b.plays
"""

TOP_ARTISTS_SQL = f"""
WITH {FACTS_CTE},
per AS (SELECT artist_id, count(*) AS plays FROM facts GROUP BY artist_id),
best AS (SELECT artist_id, plays, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM per)
SELECT CAST(b.rank AS INTEGER) AS rank, b.artist_id, min(c.artist_name) AS name,
       CAST(b.plays AS BIGINT) AS plays
FROM best b JOIN song_catalog c ON c.artist_id = b.artist_id
WHERE b.rank <= 10
GROUP BY b.rank, b.artist_id, b.plays
"""

TOP_SONGS_BY_LEVEL_SQL = f"""
WITH {FACTS_CTE},
per AS (SELECT level, song_id, count(*) AS plays FROM facts GROUP BY level, song_id),
r AS (SELECT level, song_id, plays,
             row_number() OVER (PARTITION BY level ORDER BY plays DESC, song_id) AS rank FROM per)
SELECT level, CAST(rank AS INTEGER) AS rank, song_id, CAST(plays AS BIGINT) AS plays
FROM r WHERE rank <= 5
"""

TOP_ARTISTS_WEEKLY_SQL = f"""
WITH {FACTS_CTE},
per AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start,
               artist_id, count(*) AS plays FROM facts GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id) AS rank FROM per)
SELECT week_start, CAST(rank AS INTEGER) AS rank, artist_id, CAST(plays AS BIGINT) AS plays
FROM r WHERE rank <= 5
"""

ARTIST_POPULARITY_TREND_SQL = f"""
WITH {FACTS_CTE},
per AS (SELECT artist_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start,
               count(*) AS plays FROM facts GROUP BY 1, 2)
SELECT artist_id, week_start, CAST(plays AS BIGINT) AS plays,
       CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank,
       CAST(lag(plays) OVER (PARTITION BY artist_id ORDER BY week_start) AS BIGINT) AS prev_plays,
       CAST(plays - lag(plays) OVER (PARTITION BY artist_id ORDER BY week_start) AS BIGINT) AS change
FROM per
"""

ARTIST_REACH_SQL = f"""
WITH {FACTS_CTE}
SELECT artist_id, CAST(count(DISTINCT userId) AS BIGINT) AS listeners, CAST(count(*) AS BIGINT) AS plays
FROM facts GROUP BY artist_id
"""

NEW_LISTENERS_WEEKLY_SQL = f"""
WITH {FACTS_CTE},
firsts AS (SELECT artist_id, userId, min(ts) AS first_ts FROM facts
           WHERE userId IS NOT NULL GROUP BY artist_id, userId)
SELECT artist_id, CAST(date_trunc('week', make_timestamp(first_ts * 1000)) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS new_listeners
FROM firsts GROUP BY 1, 2
"""

FAVORITE_ARTIST_PER_USER_SQL = f"""
WITH {FACTS_CTE},
per AS (SELECT userId, artist_id, count(*) AS plays FROM facts WHERE userId IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(plays) OVER (PARTITION BY userId) AS total,
             row_number() OVER (PARTITION BY userId ORDER BY plays DESC, artist_id) AS rn FROM per)
SELECT userId AS user_id, artist_id, CAST(plays AS BIGINT) AS plays,
       CAST(plays AS DOUBLE) / total AS share
FROM r WHERE rn = 1
"""

REPEAT_LISTENS_SQL = f"""
WITH {FACTS_CTE}
SELECT userId AS user_id, song_id, CAST(count(*) AS BIGINT) AS plays,
       make_timestamp((min(ts) // 1000) * 1000000) AS first_play,
       make_timestamp((max(ts) // 1000) * 1000000) AS last_play
FROM facts WHERE userId IS NOT NULL
GROUP BY userId, song_id HAVING count(*) >= 5
"""

LISTENING_FREQUENCY_SQL = f"""
WITH {FACTS_CTE}
SELECT userId AS user_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS BIGINT) AS active_days,
       count(*) / count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS plays_per_day
FROM facts WHERE userId IS NOT NULL GROUP BY userId
"""

PLAYS_BY_ARTIST_LOCATION_SQL = f"""
WITH {FACTS_CTE}
SELECT artist_location, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT artist_id) AS BIGINT) AS artists
FROM facts GROUP BY artist_location
"""

PLAYS_BY_RELEASE_YEAR_SQL = f"""
WITH {FACTS_CTE}
SELECT year, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT song_id) AS BIGINT) AS songs
FROM facts GROUP BY year
"""

ARTIST_MONTHLY_LISTENERS_SQL = f"""
WITH {FACTS_CTE}
SELECT artist_id, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT userId) AS BIGINT) AS listeners
FROM facts GROUP BY 1, 2
"""

_REGION = "CASE WHEN contains(location, ', ') THEN trim(string_split(location, ', ')[-1]) END"

ARTIST_LOCATION_REACH_SQL = f"""
WITH {FACTS_CTE}
SELECT artist_id, CAST(count(DISTINCT {_REGION}) AS BIGINT) AS regions FROM facts GROUP BY artist_id
"""

LISTENING_CUBE_SQL = f"""
WITH {FACTS_CTE},
keyed AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, level,
                 {_REGION} AS region, userId FROM facts)
SELECT grouping(week_start) = 0 AS by_week, grouping(level) = 0 AS by_level, grouping(region) = 0 AS by_region,
       week_start, level, region, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT userId) AS BIGINT) AS listeners
FROM keyed GROUP BY CUBE (week_start, level, region)
"""
