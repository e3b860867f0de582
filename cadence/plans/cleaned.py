"""Cleaned tables for analysis: every real play once, and the history of user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.textfn import normalize_text
from cadence.functions.timefn import epoch_ms_to_timestamp
from cadence.operators.chunks import ROWS_PER_CHUNK, neighbor_values
from cadence.operators.facts import is_play, match_catalog
from cadence.operators.nearest import match_nearest
from cadence.operators.repeats import distinct_rows
from cadence.operators.sequences import attribute_to_previous
from cadence.plans.star import FACTS_CTE
from cadence.schemas import USERS_COLUMNS
from cadence.sources import tables

PROFILE = USERS_COLUMNS[1:]


def one_fact_per_play(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts that hold each real play once, matched to one catalog record.

    Rows of the log that agree in all columns are one play that was delivered
    again.  A play takes the record of its song and artist whose duration is nearest to its
    length, by exact text or, if there is none, by text in Unicode NFC, lower case and
    without surrounding white space.  Ties, and plays without a length, take the least
    (song_id, artist_id).  Plays without any record are left out; those without a user stay.
    """
    plays = distinct_rows(log.where(is_play()))
    asked = plays.select("song", "artist", "length").distinct()
    offered = catalog.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        F.struct("song_id", "artist_id").alias("record"),
    ).distinct()
    exact = match_nearest(asked, offered, ["song", "artist"], "length", "record")
    names = offered.select("song", "artist").distinct()
    missed = asked.join(names, ["song", "artist"], "left_anti")
    alike = [normalize_text("song").alias("n_song"), normalize_text("artist").alias("n_artist")]
    # Text is normalized once for each name, not for each record.
    loose = offered.join(names.select("*", *alike), ["song", "artist"])
    missed = missed.select("*", *alike)
    variants = match_nearest(missed, loose, ["n_song", "n_artist"], "length", "record").withColumnRenamed("length", "n_length")
    recovered = missed.withColumnRenamed("length", "m_length").join(variants, ["n_song", "n_artist"])
    recovered = recovered.where("m_length <=> n_length").select("song", "artist", F.col("m_length").alias("length"), "record")
    found = exact.unionByName(recovered).withColumnRenamed("length", "f_length")
    return plays.join(found, ["song", "artist"]).where("length <=> f_length").select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "record.song_id",
        "record.artist_id",
        "session_id",
        F.col("itemInSession").alias("item_in_session"),
    )


def user_profile_history(updates: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Every profile that a user has had, with the time from which and until which it held.

    Messages may come in any order and repeatedly; of messages with the same time
    the one with the greatest ``update_id`` counts.  A period ends where the next one with another profile
    begins; the last has no end.  Messages without user or time are left out.
    """
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', updated_at)")
    known = updates.where("user_id IS NOT NULL AND updated_at IS NOT NULL")
    told = known.groupBy("user_id", "updated_at").agg(F.max(F.struct("update_id", *PROFILE)).alias("m"))
    told = told.select("user_id", "updated_at", F.struct(*[f"m.{c}" for c in PROFILE]).alias("profile"), micros.alias("at"))
    follows = neighbor_values(told, "user_id", ["at"], ["profile"], "previous", rows_per_chunk)
    # The first message has no profile before it.
    begins = follows.where(~F.col("profile").eqNullSafe(F.col("_prev_profile"))).select("user_id", "updated_at", "profile", "at")
    periods = neighbor_values(begins, "user_id", ["at"], ["updated_at"], "next", rows_per_chunk)
    return periods.select(
        "user_id", "profile.*", F.col("updated_at").alias("valid_from"), F.col("_next_updated_at").alias("valid_to")
    )


def songplays_with_profile_history(log: DataFrame, catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Facts with the profile that their user had when the song was played.

    A change counts from its own second on.  Facts without a user, or from before the
    user's first message, have NULLs instead.
    """
    facts = match_catalog(log, catalog, ["ts", "userId", "level", "session_id"], ["song_id", "artist_id"]).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "session_id", "song_id", "artist_id"
    )
    # Twice the seconds, so that a fact comes right after the change of its own second.
    seconds = lambda at: F.expr(f"2 * timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', {at})")
    periods = user_profile_history(updates).withColumn("position", seconds("valid_from"))
    profile = F.struct("first_name", "last_name", "gender", F.col("level").alias("profile_level"), "valid_from")
    timed = facts.where("user_id IS NOT NULL").withColumn("position", seconds("start_time") + 1)
    found = attribute_to_previous(timed, periods, "user_id", "position", profile, "profile").drop("position")
    nobody = facts.where("user_id IS NULL").withColumn("profile", F.lit(None).cast(found.schema["profile"].dataType))
    return found.unionByName(nobody).select(*facts.columns, "profile.*")


def one_fact_per_play_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_fact_per_play(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def user_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile_history(tables.user_updates(spark, data_dir))


def songplays_with_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return songplays_with_profile_history(
        tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir), tables.user_updates(spark, data_dir)
    )


# ---------------------------------------------------------------- SQL of the same results

ONE_FACT_PER_PLAY_SQL = """
WITH plays AS (SELECT row_number() OVER () AS play, * FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')),
exact AS (SELECT play, length, c.* FROM plays JOIN song_catalog c ON song = title AND artist = artist_name),
loose AS (SELECT play, length, c.* FROM (SELECT * FROM plays WHERE play NOT IN (SELECT play FROM exact)) p
          JOIN song_catalog c ON lower(trim(nfc_normalize(song))) = lower(trim(nfc_normalize(title)))
                             AND lower(trim(nfc_normalize(artist))) = lower(trim(nfc_normalize(artist_name)))),
best AS (SELECT *, row_number() OVER (PARTITION BY play ORDER BY abs(duration - length) NULLS LAST, song_id, artist_id) AS rank
         FROM (SELECT * FROM exact UNION ALL SELECT * FROM loose))
SELECT make_timestamp(CAST(floor(ts / 1000.0) AS BIGINT) * 1000000) AS start_time, userId AS user_id, level,
       best.song_id, best.artist_id, session_id, itemInSession AS item_in_session
FROM plays JOIN best USING (play) WHERE rank = 1
"""

USER_PROFILE_HISTORY_SQL = """
WITH told AS (SELECT * FROM (SELECT DISTINCT * FROM user_updates)
              QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1),
seen AS (SELECT *, row_number() OVER w AS n, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l,
                lag(gender) OVER w AS g, lag(level) OVER w AS v
         FROM told WINDOW w AS (PARTITION BY user_id ORDER BY updated_at))
SELECT user_id, first_name, last_name, gender, level, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
FROM seen
WHERE n = 1 OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR gender IS DISTINCT FROM g OR level IS DISTINCT FROM v
"""

SONGPLAYS_WITH_PROFILE_HISTORY_SQL = f"""
WITH {FACTS_CTE},
f AS (SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, userId AS user_id, level, session_id, song_id, artist_id FROM facts),
h AS ({USER_PROFILE_HISTORY_SQL})
SELECT f.*, h.first_name, h.last_name, h.gender, h.level AS profile_level, h.valid_from
FROM f LEFT JOIN h ON f.user_id = h.user_id AND h.valid_from <= f.start_time AND (h.valid_to IS NULL OR h.valid_to > f.start_time)
"""
