"""Data-quality reports: duplicates, widths, catalog checks, match gaps.

These explain where the star schema's row counts come from: repeated log
rows, over-wide values, catalog records that multiply facts, artist
profiles that repeat in the artist dimension, and plays that find no
catalog record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.textfn import normalize_text, utf8_length
from cadence.functions.timefn import epoch_ms_to_timestamp, iso_week, weekday_flag
from cadence.operators.constraints import rule_violation_counts
from cadence.operators.latest import latest_per_key
from cadence.operators.facts import match_catalog, plays
from cadence.operators.repeats import distinct_rows, split_repeats
from cadence.schemas import (
    CATALOG_COLUMNS,
    LOG_COLUMNS,
    LOG_WIDTHS,
    STAR_REQUIRED,
    STAR_WIDTHS,
)
from cadence.sources import tables
from cadence.plans.star import FACTS_CTE


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)


# ---------------------------------------------------------------- log rows


def dedup_activity_log(log: DataFrame) -> DataFrame:
    """One row per distinct log row (all 18 columns, NULL equal to NULL)."""
    return distinct_rows(log.select(*LOG_COLUMNS))


def exact_duplicate_events(log: DataFrame) -> DataFrame:
    """Distinct log rows delivered two or more times, with their copy count."""
    _, repeated = split_repeats(log.select(*LOG_COLUMNS))
    return (
        repeated.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("session_id", "itemInSession", "ts", "page", "userId", "copies")
    )


def check_log_widths(log: DataFrame) -> DataFrame:
    """One row per (log row, string column) whose value exceeds its byte width."""
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                utf8_length(c).alias("byte_length"),
                F.lit(w).alias("width"),
            )
            for c, w in LOG_WIDTHS.items()
        ]
    )
    return (
        log.select("session_id", "itemInSession", "ts", F.explode(checks).alias("c"))
        .where(F.col("c.byte_length") > F.col("c.width"))
        .select(
            "session_id",
            "itemInSession",
            "ts",
            F.col("c.column_name").alias("column_name"),
            F.col("c.byte_length").cast("int").alias("byte_length"),
            F.col("c.width").cast("int").alias("width"),
        )
    )


# ---------------------------------------------------------------- catalog


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """(title, artist_name) pairs held by two or more catalog records."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("title", "artist_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.countDistinct("song_id").cast("long").alias("song_ids"),
        )
        .where(F.col("records") >= 2)
    )


def artist_profile_ties(catalog: DataFrame) -> DataFrame:
    """Artists whose greatest-year records hold two or more distinct profiles."""
    best = latest_per_key(
        catalog.select(
            "artist_id", "year", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
        ),
        "artist_id",
        "year",
    )
    profiles = best.select(
        "artist_id", "year", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()
    return (
        profiles.groupBy("artist_id")
        .agg(F.max("year").alias("max_year"), F.count(F.lit(1)).cast("long").alias("profiles"))
        .where(F.col("profiles") >= 2)
        .select("artist_id", F.col("max_year").cast("int").alias("max_year"), "profiles")
    )


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Eight record counts, one per check, in one aggregate pass plus two small groupings."""
    base = catalog.agg(
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(F.col("year") == 0).alias("zero_year"),
        F.count_if(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull()).alias(
            "missing_coordinates"
        ),
        F.count_if(
            F.col("artist_location").isNull() | (F.trim(F.col("artist_location")) == "")
        ).alias("empty_location"),
        F.count_if(utf8_length("title") > 200).alias("title_too_wide"),
        F.count_if(utf8_length("artist_name") > 200).alias("artist_name_too_wide"),
        F.count(F.lit(1)).alias("_records"),
    )
    distinct_records = catalog.select(*CATALOG_COLUMNS).distinct().select(
        F.count(F.lit(1))
    ).scalar()
    repeated_song_ids = (
        catalog.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.coalesce(F.sum("n"), F.lit(0)))
        .scalar()
    )
    wide = base.select(
        "*",
        (F.col("_records") - distinct_records).alias("repeated_record"),
        repeated_song_ids.alias("repeated_song_id"),
    )
    names = [
        "null_year",
        "zero_year",
        "missing_coordinates",
        "empty_location",
        "title_too_wide",
        "artist_name_too_wide",
        "repeated_record",
        "repeated_song_id",
    ]
    return wide.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("records")) for n in names]
            )
        ).alias("r")
    ).select("r.check_name", "r.records")


# ---------------------------------------------------------------- matching gaps


def _normalized_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct normalized (title, artist_name) keys with their records."""
    keys = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        "title", "artist_name", "song_id", "artist_id"
    )
    distinct_pairs = keys.select("title", "artist_name").distinct()
    normalized = distinct_pairs.select(
        "title",
        "artist_name",
        normalize_text("title").alias("n_title"),
        normalize_text("artist_name").alias("n_artist"),
    )
    return normalized.join(keys, ["title", "artist_name"])


def _unmatched_play_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays without an exact catalog match (NULL song or artist included)."""
    exact = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist")
    ).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).distinct()
    return plays(log).join(exact, ["song", "artist"], "left_anti")


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (song, artist) of unmatched plays, text variants told from absences."""
    missed = (
        _unmatched_play_keys(log, catalog)
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).cast("long").alias("plays"))
    )
    normalized = missed.select(
        "song",
        "artist",
        "plays",
        normalize_text("song").alias("n_song"),
        normalize_text("artist").alias("n_artist"),
    )
    cat_keys = (
        _normalized_catalog_keys(catalog)
        .select(F.col("n_title").alias("n_song"), "n_artist")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return normalized.join(cat_keys, ["n_song", "n_artist"], "left").select(
        "song",
        "artist",
        "plays",
        F.when(F.col("_hit"), F.lit("text_variant")).otherwise(F.lit("not_in_catalog")).alias("reason"),
    )


def normalized_match_recovery(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched plays paired with every record that matches after normalizing."""
    missed = _unmatched_play_keys(log, catalog).select(
        "ts", "userId", "session_id", "itemInSession", "song", "artist"
    )
    keys = missed.select("song", "artist").distinct()
    keyed = keys.select(
        "song", "artist", normalize_text("song").alias("n_title"), normalize_text("artist").alias("n_artist")
    )
    cat = _normalized_catalog_keys(catalog).select("n_title", "n_artist", "song_id", "artist_id")
    pairs = keyed.join(cat, ["n_title", "n_artist"]).select("song", "artist", "song_id", "artist_id")
    return missed.join(pairs, ["song", "artist"]).select(
        "ts", "userId", "session_id", "itemInSession", "song", "artist", "song_id", "artist_id"
    )


def length_mismatch_plays(log: DataFrame, catalog: DataFrame, tolerance: float = 1.0) -> DataFrame:
    facts = match_catalog(
        log, catalog, ["ts", "userId", "session_id", "length"], ["song_id", "duration"]
    )
    return facts.where(
        F.col("length").isNotNull()
        & F.col("duration").isNotNull()
        & (F.abs(F.col("length") - F.col("duration")) > tolerance)
    ).select(
        "ts",
        "userId",
        "session_id",
        "song_id",
        "length",
        "duration",
        (F.col("length") - F.col("duration")).alias("diff"),
    )


def check_fact_constraints(log: DataFrame, catalog: DataFrame, fail_on_null: bool = True) -> DataFrame:
    """Per rule, the facts breaking it; fails when a required column is NULL.

    One aggregate pass over the facts.  The failure happens when the report
    is computed, so a load that checks before writing writes nothing.
    """
    facts = match_catalog(
        log,
        catalog,
        ["userId", "level", "location", "userAgent"],
        ["song_id", "artist_id"],
    ).select(
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    required = [c for c in STAR_REQUIRED["songplays"] if c in facts.columns]
    report = rule_violation_counts(facts, required, STAR_WIDTHS["songplays"])
    if not fail_on_null:
        return report
    # A filter, unlike a column, is computed by every use of the report, counts included.
    failure = F.raise_error(F.concat(F.lit("required fact column is NULL: "), F.col("rule"))).cast("boolean")
    return report.where(F.when(F.col("rule").endswith("_null"), failure).otherwise(F.lit(True)))


def star_with_dimensions(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each fact widened with its own log row's and record's attributes."""
    facts = match_catalog(
        log,
        catalog,
        ["ts", "userId", "firstName", "lastName", "level", "session_id"],
        ["song_id", "title", "year", "artist_id", "artist_name"],
    )
    t = epoch_ms_to_timestamp("ts")
    return facts.select(
        t.alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "level",
        "session_id",
        "song_id",
        "title",
        "year",
        "artist_id",
        "artist_name",
        F.hour(t).cast("int").alias("hour"),
        iso_week(t).alias("week"),
        weekday_flag(t).alias("weekday"),
    )


def plays_between(log: DataFrame, catalog: DataFrame, start: str, end: str) -> DataFrame:
    """Facts with start <= start_time < end, in time order.

    The bounds are turned into epoch-millisecond bounds on ``ts`` so the
    filter is pushed into the Parquet scan (row-group skipping on ts).
    """
    lo_ms = F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', TIMESTAMP_NTZ'{start}')")
    hi_ms = F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', TIMESTAMP_NTZ'{end}')")
    # start_time floors ts to the second; bounds are whole seconds, so
    # start <= floor(ts) < end  <=>  start_ms <= ts < end_ms.
    window = log.where((F.col("ts") >= lo_ms) & (F.col("ts") < hi_ms))
    facts = match_catalog(window, catalog, ["ts", "userId", "level", "session_id"], ["song_id", "artist_id"])
    return facts.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "session_id",
    ).orderBy("start_time")


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def dedup_activity_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_activity_log(tables.listen_log(spark, data_dir))


def exact_duplicate_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicate_events(tables.listen_log(spark, data_dir))


def check_log_widths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_log_widths(tables.listen_log(spark, data_dir))


def catalog_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_duplicates(tables.song_catalog(spark, data_dir))


def artist_profile_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_profile_ties(tables.song_catalog(spark, data_dir))


def catalog_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_quality_report(tables.song_catalog(spark, data_dir))


def unmatched_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_plays(*_inputs(spark, data_dir))


def normalized_match_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_match_recovery(*_inputs(spark, data_dir))


def length_mismatch_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_mismatch_plays(*_inputs(spark, data_dir))


def check_fact_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_fact_constraints(*_inputs(spark, data_dir))


def star_with_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_with_dimensions(*_inputs(spark, data_dir))


def plays_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the week 2018-12-24 (inclusive) to 2018-12-31 (exclusive)."""
    return plays_between(*_inputs(spark, data_dir), "2018-12-24 00:00:00", "2018-12-31 00:00:00")


# ---------------------------------------------------------------- SQL of the same results

_ALL_LOG = ", ".join(LOG_COLUMNS)

DEDUP_ACTIVITY_LOG_SQL = f"SELECT DISTINCT {_ALL_LOG} FROM listen_log"

EXACT_DUPLICATE_EVENTS_SQL = f"""
SELECT session_id, itemInSession, ts, page, userId, CAST(count(*) AS BIGINT) AS copies
FROM listen_log GROUP BY {_ALL_LOG} HAVING count(*) >= 2
"""

CHECK_LOG_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT session_id, itemInSession, ts, '{c}' AS column_name, "
    f"CAST(octet_length(encode({c})) AS INTEGER) AS byte_length, {w} AS width "
    f"FROM listen_log WHERE octet_length(encode({c})) > {w}"
    for c, w in LOG_WIDTHS.items()
)

CATALOG_DUPLICATES_SQL = """
SELECT title, artist_name, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT song_id) AS BIGINT) AS song_ids
FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL
GROUP BY title, artist_name HAVING count(*) >= 2
"""

ARTIST_PROFILE_TIES_SQL = """
WITH m AS (SELECT artist_id, max(year) AS max_year FROM song_catalog
           WHERE artist_id IS NOT NULL GROUP BY artist_id),
p AS (SELECT DISTINCT s.artist_id, m.max_year, s.artist_name, s.artist_location,
             s.artist_latitude, s.artist_longitude
      FROM song_catalog s JOIN m ON s.artist_id = m.artist_id AND s.year = m.max_year)
SELECT artist_id, CAST(max_year AS INTEGER) AS max_year, CAST(count(*) AS BIGINT) AS profiles
FROM p GROUP BY artist_id, max_year HAVING count(*) >= 2
"""

CATALOG_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT
  count(*) FILTER (WHERE year IS NULL) AS null_year,
  count(*) FILTER (WHERE year = 0) AS zero_year,
  count(*) FILTER (WHERE artist_latitude IS NULL OR artist_longitude IS NULL) AS missing_coordinates,
  count(*) FILTER (WHERE artist_location IS NULL OR trim(artist_location) = '') AS empty_location,
  count(*) FILTER (WHERE octet_length(encode(title)) > 200) AS title_too_wide,
  count(*) FILTER (WHERE octet_length(encode(artist_name)) > 200) AS artist_name_too_wide,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(CATALOG_COLUMNS)} FROM song_catalog)) AS repeated_record,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL
       GROUP BY song_id HAVING count(*) > 1)) AS repeated_song_id
  FROM song_catalog)
SELECT check_name, CAST(records AS BIGINT) AS records FROM t
UNPIVOT (records FOR check_name IN (null_year, zero_year, missing_coordinates, empty_location,
         title_too_wide, artist_name_too_wide, repeated_record, repeated_song_id))
"""

UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT song, artist FROM listen_log l WHERE page = 'NextSong'
           AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = l.song AND c.artist_name = l.artist)),
g AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY song, artist),
n AS (SELECT DISTINCT lower(trim(nfc_normalize(title))) AS t, lower(trim(nfc_normalize(artist_name))) AS a
      FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL)
SELECT song, artist, CAST(plays AS BIGINT) AS plays,
       CASE WHEN EXISTS (SELECT 1 FROM n WHERE n.t = lower(trim(nfc_normalize(g.song)))
                         AND n.a = lower(trim(nfc_normalize(g.artist)))) THEN 'text_variant'
            ELSE 'not_in_catalog' END AS reason
FROM g
"""

NORMALIZED_MATCH_RECOVERY_SQL = """
WITH p AS (SELECT * FROM listen_log l WHERE page = 'NextSong'
           AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = l.song AND c.artist_name = l.artist))
SELECT p.ts, p.userId, p.session_id, p.itemInSession, p.song, p.artist, c.song_id, c.artist_id
FROM p JOIN song_catalog c
  ON lower(trim(nfc_normalize(c.title))) = lower(trim(nfc_normalize(p.song)))
 AND lower(trim(nfc_normalize(c.artist_name))) = lower(trim(nfc_normalize(p.artist)))
"""

LENGTH_MISMATCH_PLAYS_SQL = f"""
WITH {FACTS_CTE}
SELECT ts, userId, session_id, song_id, length, duration, length - duration AS diff
FROM facts WHERE length IS NOT NULL AND duration IS NOT NULL AND abs(length - duration) > 1.0
"""

STAR_WITH_DIMENSIONS_SQL = f"""
WITH {FACTS_CTE}
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, userId AS user_id,
       firstName AS first_name, lastName AS last_name, level, session_id, song_id, title, year,
       artist_id, artist_name,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       CAST(week(make_timestamp(ts * 1000)) AS INTEGER) AS week,
       CASE WHEN isodow(make_timestamp(ts * 1000)) <= 5 THEN 1 ELSE 0 END AS weekday
FROM facts
"""

PLAYS_BETWEEN_SQL = f"""
WITH {FACTS_CTE}
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, userId AS user_id, level,
       song_id, artist_id, session_id
FROM facts
WHERE make_timestamp((ts // 1000) * 1000000) >= TIMESTAMP '2018-12-24 00:00:00'
  AND make_timestamp((ts // 1000) * 1000000) < TIMESTAMP '2018-12-31 00:00:00'
ORDER BY start_time
"""
