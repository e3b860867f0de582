"""Jobs around the stored tables: a full reset with a profile of every column, line accounts, join-safe dimensions."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.facts import is_play
from cadence.plans import loads
from cadence.plans.loads import LOAD_ACTIVITY_LOG_SQL, LOAD_SONG_CATALOG_SQL, LOG_PARSE_SQL
from cadence.plans.pipeline import new_store
from cadence.plans.star import (
    ARTISTS_SQL,
    FACTS_CTE,
    SONGPLAYS_SQL,
    SONGS_SQL,
    STAR_LAYOUT,
    TIME_SQL,
    USERS_SQL,
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
)
from cadence.sources import ddl, tables
from cadence.sources.store import TableStore, default_store

# ---------------------------------------------------------------- reset


def recreate_tables(store: TableStore, database: str, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Drop all seven tables of a database, create them empty and fill them from the raw feeds.

    The feeds are parsed and checked first, in ``store``; a feed that breaks
    its error policy fails the job while the old tables are still there.  Returns the profile of every column.
    """
    spark = store.spark
    loads.load_staging(store, lines, files)
    staged = store.snapshot(["staging_events", "staging_songs"])
    ddl.drop_tables(spark, database)
    ddl.create_tables(spark, database)
    table = lambda name: spark.table(f"{database}.{name}")
    for name, df in staged.items():
        ddl.append_rows(df, database, name)
    events, catalog = table("staging_events"), table("staging_songs")
    builders = {
        "songplays": lambda: build_songplays(events, catalog),
        "users": lambda: build_users(events),
        "songs": lambda: build_songs(catalog),
        "artists": lambda: build_artists(catalog),
        "time": lambda: build_time(table("songplays")),
    }
    for name, build in builders.items():
        ddl.append_rows(build(), database, name)
    return reduce(DataFrame.unionByName, [column_profile(table(name), name) for name in ddl.TABLE_SCHEMAS])


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row for each column of a table: rows, nulls, distinct_values and the bytes of its longest string."""

    def figures(position: int, field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        longest = F.max(F.octet_length(c)) if isinstance(field.dataType, T.StringType) else F.lit(None)
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"),
            F.count_distinct(c).alias("distinct_values"),
            longest.cast("int").alias("max_bytes"),
        )

    columns = df.agg(F.array(*[figures(i, f) for i, f in enumerate(df.schema, 1)]).alias("columns"))
    return columns.select(F.lit(name).alias("table_name"), F.inline("columns"))


# ---------------------------------------------------------------- accounts of the raw log


def account_for_log_lines(store: TableStore, lines: DataFrame, files: DataFrame) -> DataFrame:
    """What became of the lines of each log file: rejected, another action, a play with or without a catalog record.

    ``facts`` counts pairs of a play and a record, ``userless_facts`` those that
    a fact table can't take.  There is no limit on rejects here; a malformed catalog file fails the job.  Plays are
    counted for each file and song before they meet the catalog.
    """
    songs = loads.stage_feed(store, "staging_songs", loads.parse_song_files(files), keep_text=None)
    loads.check_catalog_policy(songs)
    log = loads.stage_feed(store, "staging_events", loads.parse_log_lines(lines), keep_text=None)
    spark = store.spark
    parsed = spark.read.parquet(log.path).select("file_name", "page", "song", "artist", "userId", "reason")
    records = spark.read.parquet(songs.path).where("title IS NOT NULL AND artist_name IS NOT NULL")
    records = records.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(F.count(F.lit(1)).alias("records"))
    played = F.coalesce(F.col("reason").isNull() & is_play(), F.lit(False))
    counts = parsed.groupBy(
        "file_name", played.alias("played"), F.when(played, F.col("song")).alias("song"), F.when(played, F.col("artist")).alias("artist")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("userId").isNull()).alias("userless"),
    )
    known = F.coalesce("records", F.lit(0))
    sums = {
        "lines": F.col("lines"),
        "rejected": F.col("rejected"),
        "other_actions": F.when(~F.col("played"), F.col("lines") - F.col("rejected")),
        "unmatched_plays": F.when(F.col("played") & (known == 0), F.col("lines")),
        "matched_plays": F.when(F.col("played") & (known > 0), F.col("lines")),
        "facts": F.when(F.col("played"), F.col("lines") * known),
        "userless_facts": F.when(F.col("played"), F.col("userless") * known),
    }
    joined = counts.join(records, ["song", "artist"], "left")
    return joined.groupBy("file_name").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(c) for c, v in sums.items()])


# ---------------------------------------------------------------- dimensions with one row for each key


def join_safe_dimensions(store: TableStore, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store the facts with dimensions that hold each of their keys exactly once, and join them.

    A user has the profile of the latest action, whatever its page; songs and
    artists have the values of the record with the greatest year, an unknown year counting
    least.  Of several such rows the first in the order of the columns counts, NULL before values.
    """

    def one_each(df: DataFrame, key: str, newest: str, values: dict[str, str]) -> DataFrame:
        facts = store.spark.read.parquet(written["path"]).select(key).distinct()
        named = [F.col(source).alias(name) for source, name in values.items()]
        best = F.min(F.struct(F.col(newest).isNull(), (-F.col(newest).cast("long")).alias("age"), *named)).alias("best")
        rows = df.groupBy(key).agg(best).select(key, *[f"best.{name}" for name in values.values()])
        return rows.join(facts, key, "left_semi")

    written = store.stage("songplays", build_songplays(log, catalog), **STAR_LAYOUT["songplays"])
    profile = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "user_level"}
    users = one_each(log.withColumnRenamed("userId", "user_id"), "user_id", "ts", profile)
    # The year is compared and returned.
    dated = catalog.withColumn("_year", F.col("year"))
    songs = one_each(dated, "song_id", "_year", {c: c for c in ("title", "year", "duration")})
    places = {"artist_name": "artist_name", "artist_location": "artist_location", "artist_latitude": "latitude", "artist_longitude": "longitude"}
    artists = one_each(catalog, "artist_id", "year", places)
    store.switch(
        written,
        store.stage("users", users, **STAR_LAYOUT["users"]),
        store.stage("songs", songs, **STAR_LAYOUT["songs"]),
        store.stage("artists", artists, **STAR_LAYOUT["artists"]),
    )
    star = store.snapshot(["songplays", "users", "songs", "artists"])
    facts = star["songplays"].select("start_time", "user_id", "session_id", "song_id", "artist_id")
    joined = facts.join(star["songs"], "song_id", "left").join(star["users"], "user_id", "left").join(star["artists"], "artist_id", "left")
    return joined.select(*facts.columns, *profile.values(), "title", "year", "duration", *places.values())


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def recreate_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the database ``listening``; a session that doesn't know it gives it a folder of its own."""
    store = default_store(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS listening LOCATION '{store.root}/listening-{uuid.uuid4().hex[:8]}'")
    return recreate_tables(store, "listening", tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir))


def account_for_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_for_log_lines(default_store(spark), tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir))


def join_safe_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_safe_dimensions(
        new_store(spark, "join-safe"), tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    )


# ---------------------------------------------------------------- SQL of the same results

_TABLE_SQL = {
    "staging_events": "SELECT * FROM listen_log",
    "staging_songs": "SELECT * FROM song_catalog",
    "songplays": SONGPLAYS_SQL,
    "users": USERS_SQL,
    "songs": SONGS_SQL,
    "artists": ARTISTS_SQL,
    "time": TIME_SQL,
}


def _profile_sql(name: str, schema: T.StructType) -> str:
    longest = lambda f: f"max(octet_length(encode({f.name})))" if isinstance(f.dataType, T.StringType) else "NULL"
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {i} AS position, '{f.name}' AS column_name, count(*) AS rows, "
        f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
        f"CAST({longest(f)} AS INTEGER) AS max_bytes FROM ({_TABLE_SQL[name]})"
        for i, f in enumerate(schema, 1)
    )


RECREATE_TABLES_SQL = (
    f"WITH listen_log AS MATERIALIZED ({LOAD_ACTIVITY_LOG_SQL}), song_catalog AS MATERIALIZED ({LOAD_SONG_CATALOG_SQL}) "
    + " UNION ALL ".join(_profile_sql(name, schema) for name, schema in ddl.TABLE_SCHEMAS.items())
)

ACCOUNT_FOR_LOG_LINES_SQL = f"""
WITH song_catalog AS ({LOAD_SONG_CATALOG_SQL}),
c AS (SELECT title, artist_name, count(*) AS n FROM song_catalog GROUP BY ALL),
l AS (SELECT p.*, coalesce(reason IS NULL AND page = 'NextSong', FALSE) AS played, coalesce(n, 0) AS n
      FROM ({LOG_PARSE_SQL}) p LEFT JOIN c ON song = title AND artist = artist_name)
SELECT file_name, count(*) AS lines, count(*) FILTER (reason IS NOT NULL) AS rejected,
       count(*) FILTER (reason IS NULL AND NOT played) AS other_actions,
       count(*) FILTER (played AND n = 0) AS unmatched_plays, count(*) FILTER (played AND n > 0) AS matched_plays,
       CAST(coalesce(sum(n) FILTER (played), 0) AS BIGINT) AS facts,
       CAST(coalesce(sum(n) FILTER (played AND userId IS NULL), 0) AS BIGINT) AS userless_facts
FROM l GROUP BY file_name
"""

JOIN_SAFE_DIMENSIONS_SQL = f"""
WITH {FACTS_CTE},
u AS (SELECT userId, firstName AS first_name, lastName AS last_name, gender, level AS user_level FROM listen_log
      QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST,
                                 gender NULLS FIRST, level NULLS FIRST) = 1),
s AS (SELECT song_id, title, year, duration FROM song_catalog
      QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS LAST, title NULLS FIRST, duration NULLS FIRST) = 1),
a AS (SELECT artist_id, artist_name, artist_location, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
      QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS LAST, artist_name NULLS FIRST,
                                 artist_location NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) = 1)
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, f.userId AS user_id, session_id, f.song_id, f.artist_id,
       u.first_name, u.last_name, u.gender, u.user_level, s.title, s.year, s.duration,
       a.artist_name, a.artist_location, a.latitude, a.longitude
FROM facts f LEFT JOIN u ON f.userId = u.userId LEFT JOIN s ON f.song_id = s.song_id LEFT JOIN a ON f.artist_id = a.artist_id
"""
