"""Streaming jobs over the activity log, the profile feed and raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timefn import epoch_ms_to_timestamp, utc_date
from cadence.operators.facts import is_play, match_catalog
from cadence.operators.topk import top_k_per_group
from cadence.plans.star import FACTS_CTE
from cadence.schemas import LOG_COLUMNS, LOG_SCHEMA
from cadence.session import ship_package
from cadence.sources import tables
from cadence.sources.store import TableStore
from cadence.streaming.state import SESSION_OUT, SESSION_STATE, session_state_function
from cadence.streaming.runner import (
    LATENESS,
    KeyedUpsertSink,
    event_time,
    instant_to_utc_wall,
    new_checkpoint,
    run_available,
    table_stream,
)


# ---------------------------------------------------------------- transformations of a stream


def songplay_stream(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows of a streamed log against the static catalog (stream-static join)."""
    facts = match_catalog(
        log,
        catalog,
        ["ts", "userId", "level", "session_id", "location", "userAgent"],
        ["song_id", "artist_id"],
    )
    return facts.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def artist_plays_hourly_stream(log: DataFrame, catalog: DataFrame) -> DataFrame:
    facts = match_catalog(log, catalog, ["ts"], ["artist_id"]).withColumn("event_time", event_time("ts"))
    return (
        facts.withWatermark("event_time", LATENESS)
        .groupBy("artist_id", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("long").alias("plays"))
        .select("artist_id", instant_to_utc_wall(F.col("w.start")).alias("window_start"), "plays")
    )


def error_rate_hourly_stream(log: DataFrame) -> DataFrame:
    is_error = F.coalesce((F.col("status") == 404) | (F.col("page") == "Error"), F.lit(False))
    return (
        log.withColumn("event_time", event_time("ts"))
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("long").alias("actions"), F.count_if(is_error).cast("long").alias("errors"))
        .select(
            instant_to_utc_wall(F.col("w.start")).alias("window_start"),
            "actions",
            "errors",
            (F.col("errors") / F.col("actions")).cast("double").alias("rate"),
        )
    )


def dedup_stream(log: DataFrame) -> DataFrame:
    """Each distinct row once; dedup keys expire with the watermark."""
    return (
        log.withColumn("event_time", event_time("ts"))
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(LOG_COLUMNS)
        .select(*LOG_COLUMNS)
    )


def session_windows_stream(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Per-user sessions split by more than ``gap_ms`` of inactivity.

    Each user's open sessions live in streaming state; a micro-batch folds
    its rows in (a late row bridging two sessions merges them) and emits
    the sessions that it changed.  Once the watermark passes a session's end
    by more than the gap, the session is emitted as final and leaves the
    state, which bounds state to the lateness horizon.
    """
    ship_package(log.sparkSession)
    rows = log.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        "ts",
        F.when(is_play(), 1).otherwise(0).alias("is_play"),
        event_time("ts").alias("event_time"),
    )
    return (
        rows.withWatermark("event_time", LATENESS)
        .groupBy("user_id")
        .applyInPandasWithState(
            session_state_function(gap_ms), SESSION_OUT, SESSION_STATE, "update", "EventTimeTimeout"
        )
    )


def latest_profile_stream(updates: DataFrame) -> DataFrame:
    """Per user, the message with the greatest (updated_at, update_id) so far."""
    best = F.max(
        F.struct("updated_at", "update_id", "first_name", "last_name", "gender", "level")
    ).alias("m")
    return updates.groupBy("user_id").agg(best).select(
        "user_id",
        "m.first_name",
        "m.last_name",
        "m.gender",
        "m.level",
        "m.updated_at",
        "m.update_id",
    )


def daily_song_counts_stream(log: DataFrame, catalog: DataFrame) -> DataFrame:
    facts = match_catalog(log, catalog, ["ts"], ["song_id"]).withColumn("event_time", event_time("ts"))
    return (
        facts.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day").alias("w"), "song_id")
        .agg(F.count(F.lit(1)).cast("long").alias("plays"))
        .select(F.to_date(instant_to_utc_wall(F.col("w.start"))).alias("day"), "song_id", "plays")
    )


# ---------------------------------------------------------------- running streams


def run_appending(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append the stream's rows to a Parquet folder, exactly once through its commit log."""
    run_available(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return stream.sparkSession.read.parquet(sink)


def run_upserting(stream: DataFrame, sink: KeyedUpsertSink, checkpoint: str) -> DataFrame:
    writer = stream.writeStream.outputMode("update").foreachBatch(sink)
    run_available(writer, checkpoint)
    return sink.read()


def _sessions_overlap(current: DataFrame, batch: DataFrame):
    """A stored session is replaced by an emitted one of the same user it overlaps."""
    return (
        (current["user_id"] == batch["user_id"])
        & (current["start_ts"] <= batch["end_ts"])
        & (current["end_ts"] >= batch["start_ts"])
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)
#
# Each job processes what has arrived, then returns the whole result so far.  Its
# checkpoint and result tables live in ``state_dir``: the same folder continues
# where the last run stopped, and without one the job starts afresh.


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "listen_log", LOG_SCHEMA)


def _append(stream: DataFrame, name: str, state_dir: str | None) -> DataFrame:
    state = state_dir or new_checkpoint(stream.sparkSession, name)
    return run_appending(stream, f"{state}/rows", f"{state}/checkpoint")


def _upsert(stream: DataFrame, name: str, keys: list[str], state_dir: str | None, superseded=None) -> DataFrame:
    spark = stream.sparkSession
    state = state_dir or new_checkpoint(spark, name)
    sink = KeyedUpsertSink(TableStore(spark, f"{state}/tables"), name, keys, superseded)
    return run_upserting(stream, sink, f"{state}/checkpoint")


def stream_songplays_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    facts = songplay_stream(_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return _append(facts, "songplays", state_dir)


def stream_dedup_log_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _append(dedup_stream(_log(spark, data_dir)), "distinct_log", state_dir)


def stream_artist_plays_hourly_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    plays = artist_plays_hourly_stream(_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return _upsert(plays, "artist_plays_hourly", ["artist_id", "window_start"], state_dir)


def stream_error_rate_hourly_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _upsert(error_rate_hourly_stream(_log(spark, data_dir)), "error_rate_hourly", ["window_start"], state_dir)


def stream_session_windows_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    sessions = session_windows_stream(_log(spark, data_dir))
    return _upsert(sessions, "session_windows", ["user_id", "start_ts"], state_dir, _sessions_overlap)


def stream_latest_user_profile_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    updates = table_stream(spark, data_dir, "user_updates", tables.user_updates(spark, data_dir).schema)
    return _upsert(latest_profile_stream(updates), "latest_user_profile", ["user_id"], state_dir)


def stream_top_songs_daily_job(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, k: int = 3
) -> DataFrame:
    plays = daily_song_counts_stream(_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return top_daily(_upsert(plays, "daily_song_plays", ["day", "song_id"], state_dir), k)


def top_daily(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most-played songs of each day from maintained daily counts."""
    return top_k_per_group(
        counts, ["day"], k, [F.col("plays").desc(), F.col("song_id").asc()]
    ).select("day", "rank", "song_id", "plays")


# ---------------------------------------------------------------- SQL of the same final results

STREAM_SONGPLAYS_SQL = f"""
WITH {FACTS_CTE}
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, userId AS user_id, level, song_id, artist_id,
       session_id, location, userAgent AS user_agent
FROM facts
"""

STREAM_DEDUP_LOG_SQL = f"SELECT DISTINCT {', '.join(LOG_COLUMNS)} FROM listen_log"

STREAM_ARTIST_PLAYS_HOURLY_SQL = f"""
WITH {FACTS_CTE}
SELECT artist_id, make_timestamp((ts // 3600000) * 3600000000) AS window_start, CAST(count(*) AS BIGINT) AS plays
FROM facts GROUP BY 1, 2
"""

STREAM_ERROR_RATE_HOURLY_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000000) AS window_start, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE status = 404 OR page = 'Error') AS BIGINT) AS errors,
       count(*) FILTER (WHERE status = 404 OR page = 'Error') / count(*) AS rate
FROM listen_log GROUP BY 1
"""

STREAM_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT userId, ts, page,
                  CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                         OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000
                       THEN 1 ELSE 0 END AS s
           FROM listen_log WHERE userId IS NOT NULL),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM r)
SELECT userId AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS actions, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM n GROUP BY userId, session_no
"""

STREAM_LATEST_USER_PROFILE_SQL = """
SELECT user_id, first_name, last_name, gender, level, updated_at, update_id
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) AS rn
      FROM user_updates) WHERE rn = 1
"""

STREAM_TOP_SONGS_DAILY_SQL = f"""
WITH {FACTS_CTE},
c AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song_id, count(*) AS plays FROM facts GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, song_id, CAST(plays AS BIGINT) AS plays FROM r WHERE rank <= 3
"""
