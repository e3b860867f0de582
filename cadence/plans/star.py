"""Star-schema builders: the song-play fact table and its four dimensions.

* ``songplays`` -- one row per fact (log play x matching catalog record)
* ``users``     -- each user's profile at their last action, if it is a play
* ``songs``     -- every catalog record, projected
* ``artists``   -- each artist's profile(s) in its greatest release year
* ``time``      -- one calendar row per second that holds a fact
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timefn import calendar_parts, epoch_ms_to_timestamp
from cadence.operators.constraints import require_not_null
from cadence.operators.facts import match_catalog
from cadence.operators.identity import assign_identity
from cadence.operators.latest import latest_per_key
from cadence.schemas import SONGPLAYS_COLUMNS
from cadence.sources import tables
from cadence.sources.store import TableStore, default_store

# ---------------------------------------------------------------- builders


def build_songplays(
    log: DataFrame, catalog: DataFrame, id_seed: int = 0, require_user: bool = True
) -> DataFrame:
    """Fact table rows.

    With ``require_user`` (the default, used for every stored fact table),
    writing the rows fails if a fact lacks a user id.
    """
    facts = match_catalog(
        log,
        catalog,
        ["ts", "userId", "level", "session_id", "location", "userAgent"],
        ["song_id", "artist_id"],
    )
    shaped = facts.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    with_id = assign_identity(shaped, "songplay_id", seed=id_seed).select(*SONGPLAYS_COLUMNS)
    if not require_user:
        return with_id
    return require_not_null(with_id, ["user_id"], "songplays")


def build_users(log: DataFrame) -> DataFrame:
    """Profiles at each user's greatest ts (any page), kept when a play."""
    last = latest_per_key(
        log.select("userId", "ts", "page", "firstName", "lastName", "gender", "level"),
        "userId",
        "ts",
    )
    return (
        last.where(F.col("page") == "NextSong")
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_songs(catalog: DataFrame) -> DataFrame:
    """Every catalog record projected; repeated records stay."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration")


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist profiles among each artist's greatest-year records."""
    best = latest_per_key(
        catalog.select(
            "artist_id", "year", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
        ),
        "artist_id",
        "year",
    )
    return best.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_time(songplays: DataFrame) -> DataFrame:
    """One calendar row per distinct fact second.

    De-duplicates the seconds first (partial aggregate before the shuffle),
    then derives the calendar parts from the much smaller distinct set.
    """
    seconds = songplays.select("start_time").distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))


# ---------------------------------------------------------------- jobs


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else default_store(spark)


# ``songplays`` and ``songs`` share their buckets, so the join of the two reads
# matching buckets without a shuffle.  ``users`` and ``artists`` are kept in slices of
# their key, of which an update writes only those with changed keys.  Joins broadcast small dimensions.
STAR_LAYOUT: dict[str, dict] = {
    "songplays": {"bucket_by": "song_id", "sort_by": "start_time", "identity": "songplay_id"},
    "users": {"slice_by": "user_id"},
    "songs": {"bucket_by": "song_id"},
    "artists": {"slice_by": "artist_id"},
    "time": {},
}


def store_star_table(store: TableStore, name: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Write one star table in its warehouse layout."""
    return store.write(name, df, run_id=run_id, **STAR_LAYOUT[name])


def songplays_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and write the fact table; return it as stored."""
    fact = build_songplays(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return store_star_table(_store(spark, store), "songplays", fact)


def users_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return store_star_table(_store(spark, store), "users", build_users(tables.listen_log(spark, data_dir)))


def songs_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write songs bucketed on song_id, co-located with the fact table."""
    return store_star_table(_store(spark, store), "songs", build_songs(tables.song_catalog(spark, data_dir)))


def artists_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return store_star_table(_store(spark, store), "artists", build_artists(tables.song_catalog(spark, data_dir)))


def time_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Derive and write ``time`` from the facts of the typed log and catalog."""
    facts = build_songplays(
        tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir), require_user=False
    )
    return store_star_table(_store(spark, store), "time", build_time(facts))


# ---------------------------------------------------------------- SQL of the same results

FACTS_CTE = """
facts AS (
  SELECT l.*, c.song_id, c.artist_id, c.title, c.artist_name, c.year, c.duration,
         c.artist_location, c.artist_latitude, c.artist_longitude
  FROM listen_log l JOIN song_catalog c ON l.song = c.title AND l.artist = c.artist_name
  WHERE l.page = 'NextSong'
)"""

SONGPLAYS_SQL = f"""
WITH {FACTS_CTE}
SELECT row_number() OVER () - 1 AS songplay_id,
       make_timestamp((ts // 1000) * 1000000) AS start_time,
       userId AS user_id, level, song_id, artist_id, session_id, location,
       userAgent AS user_agent
FROM facts
"""

USERS_SQL = """
WITH actions AS (
  SELECT *, rank() OVER (PARTITION BY userId ORDER BY ts DESC) AS recency FROM listen_log WHERE userId IS NOT NULL
)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM actions WHERE recency = 1 AND page = 'NextSong'
GROUP BY ALL
"""

SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"

ARTISTS_SQL = """
WITH profiles AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude, dense_rank() OVER (PARTITION BY artist_id ORDER BY year DESC) AS newness
  FROM song_catalog WHERE artist_id IS NOT NULL AND year IS NOT NULL
)
SELECT * EXCLUDE (newness) FROM profiles WHERE newness = 1 GROUP BY ALL
"""

TIME_SQL = f"""
WITH {FACTS_CTE},
secs AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM facts)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CASE WHEN isodow(start_time) <= 5 THEN 1 ELSE 0 END AS weekday
FROM secs
"""


# ---------------------------------------------------------------- ad hoc SQL over the star


def register_star(spark: SparkSession, star: dict[str, DataFrame]) -> None:
    """Expose star tables as temporary views named after them."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)


def build_star(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five star tables as (unstored) DataFrames, for ad hoc queries."""
    facts = build_songplays(log, catalog, require_user=False)
    return {
        "songplays": facts,
        "users": build_users(log),
        "songs": build_songs(catalog),
        "artists": build_artists(catalog),
        "time": build_time(facts),
    }


def star_query(spark: SparkSession, sql: str, star: dict[str, DataFrame]) -> DataFrame:
    """Run an analyst's SQL over the fact table and its four dimensions."""
    register_star(spark, star)
    return spark.sql(sql)


# An example analyst question: when do free and paid users listen?
PLAYS_BY_WEEKDAY_AND_LEVEL = """
SELECT t.weekday, f.level, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM songplays f JOIN time t ON f.start_time = t.start_time
GROUP BY t.weekday, f.level
"""


def star_query_job(spark: SparkSession, data_dir: str, sql: str = PLAYS_BY_WEEKDAY_AND_LEVEL) -> DataFrame:
    star = build_star(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return star_query(spark, sql, star)


STAR_QUERY_SQL = f"""
WITH {FACTS_CTE}
SELECT CASE WHEN isodow(make_timestamp(ts * 1000)) <= 5 THEN 1 ELSE 0 END AS weekday, level,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM facts GROUP BY 1, 2
"""
