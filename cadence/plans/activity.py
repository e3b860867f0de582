"""Activity reports over the typed log: who is active, when, on what.

All are single-pass aggregates of the log (partial aggregation before the
shuffle); distinct counts use Spark's two-phase distinct aggregation, so a
hot key's distinct values are spread over the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.textfn import platform_of, region_of
from cadence.functions.timefn import (
    epoch_ms_to_timestamp,
    hour_start,
    iso_dow,
    utc_date,
    week_start,
    weekday_flag,
)
from cadence.operators.facts import has_user, is_play
from cadence.operators.quantiles import exact_percentiles
from cadence.sources import tables

SESSION_PERCENTILES = (25, 50, 75, 90)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listen_log(spark, data_dir)


def daily_active_users(log: DataFrame) -> DataFrame:
    return (
        log.withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(
            F.countDistinct("userId").cast("long").alias("active_users"),
            F.countDistinct(F.when(is_play(), F.col("userId"))).cast("long").alias("listeners"),
            F.count(F.lit(1)).cast("long").alias("actions"),
        )
    )


def approx_daily_active_users(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Daily users by HyperLogLog++ sketches merged across tasks."""
    return (
        log.withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(
            F.approx_count_distinct("userId", rsd).cast("long").alias("users_est"),
            F.count(F.lit(1)).cast("long").alias("actions"),
        )
    )


def weekly_active_users(log: DataFrame) -> DataFrame:
    return (
        log.withColumn("week_start", week_start("ts"))
        .groupBy("week_start")
        .agg(
            F.countDistinct("userId").cast("long").alias("active_users"),
            F.countDistinct(F.when(F.col("level") == "paid", F.col("userId")))
            .cast("long")
            .alias("paid_users"),
        )
    )


def hourly_listening_profile(log: DataFrame) -> DataFrame:
    t = epoch_ms_to_timestamp("ts")
    per = (
        log.where(is_play())
        .groupBy(F.hour(t).cast("int").alias("hour"), weekday_flag(t).alias("weekday"))
        .agg(F.count(F.lit(1)).cast("long").alias("plays"))
    )
    # At most 48 rows, so an unpartitioned window over them is cheap.
    return per.withColumn(
        "share", (F.col("plays") / F.sum("plays").over(Window.partitionBy())).cast("double")
    )


def plays_by_weekday(log: DataFrame) -> DataFrame:
    t = epoch_ms_to_timestamp("ts")
    return (
        log.where(is_play())
        .select(iso_dow(t).alias("dow"), F.to_date(t).alias("d"), "userId")
        .groupBy("dow")
        .agg(
            F.count(F.lit(1)).cast("long").alias("plays"),
            F.countDistinct("userId").cast("long").alias("listeners"),
            F.countDistinct("d").cast("long").alias("dates"),
        )
        .withColumn("plays_per_date", (F.col("plays") / F.col("dates")).cast("double"))
    )


def listening_time_daily(log: DataFrame) -> DataFrame:
    return (
        log.where(is_play() & has_user())
        .groupBy(F.col("userId").alias("user_id"), utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("plays"),
            F.coalesce(F.sum("length"), F.lit(0.0)).cast("double").alias("seconds"),
        )
    )


def page_counts_daily(log: DataFrame) -> DataFrame:
    return log.groupBy(utc_date("ts").alias("day"), "page").agg(
        F.count(F.lit(1)).cast("long").alias("actions"),
        F.countDistinct("userId").cast("long").alias("users"),
    )


def error_rate_daily(log: DataFrame) -> DataFrame:
    is_error = (F.col("status") == 404) | (F.col("page") == "Error")
    return (
        log.groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("actions"),
            F.count_if(F.coalesce(is_error, F.lit(False))).cast("long").alias("errors"),
        )
        .withColumn("rate", (F.col("errors") / F.col("actions")).cast("double"))
    )


def platform_breakdown(log: DataFrame) -> DataFrame:
    return log.groupBy(platform_of("userAgent").alias("platform")).agg(
        F.countDistinct("userId").cast("long").alias("users"),
        F.count_if(is_play()).cast("long").alias("plays"),
        F.count(F.lit(1)).cast("long").alias("actions"),
    )


def plays_by_region(log: DataFrame) -> DataFrame:
    return (
        log.where(is_play())
        .groupBy(region_of("location").alias("region"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("plays"),
            F.countDistinct("userId").cast("long").alias("listeners"),
        )
    )


def guest_traffic(log: DataFrame) -> DataFrame:
    return (
        log.where(F.col("userId").isNull())
        .groupBy(utc_date("ts").alias("day"), "auth")
        .agg(
            F.count(F.lit(1)).cast("long").alias("actions"),
            F.countDistinct("session_id").cast("long").alias("sessions"),
            F.count_if(F.col("page") == "SubmitRegistration").cast("long").alias("registrations"),
        )
    )


def free_user_adverts(log: DataFrame) -> DataFrame:
    per = (
        log.where((F.col("page") == "Advert") & (F.col("level") == "free"))
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("adverts"),
            F.countDistinct("userId").cast("long").alias("users"),
            F.count("userId").alias("_known"),
        )
    )
    return per.select(
        "day",
        "adverts",
        "users",
        F.when(F.col("users") > 0, F.col("_known") / F.col("users")).cast("double").alias("per_user"),
    )


def heavy_users_hourly(log: DataFrame, min_plays: int = 20) -> DataFrame:
    per = (
        log.where(is_play() & has_user())
        .groupBy(F.col("userId").alias("user_id"), hour_start("ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("plays"),
            F.countDistinct("session_id").cast("long").alias("sessions"),
        )
    )
    return per.where(F.col("plays") >= min_plays)


def session_summary(log: DataFrame) -> DataFrame:
    pair = F.when(
        is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull(),
        F.struct("song", "artist"),
    )
    return (
        log.groupBy("session_id")
        .agg(
            F.max("userId").alias("user_id"),
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count(F.lit(1)).cast("long").alias("actions"),
            F.count_if(is_play()).cast("long").alias("plays"),
            F.countDistinct(pair).cast("long").alias("songs"),
        )
        .select(
            "session_id",
            "user_id",
            "started",
            "ended",
            ((F.col("ended") - F.col("started")) / F.lit(1000.0)).alias("duration_s"),
            "actions",
            "plays",
            "songs",
        )
    )


def session_length_by_level(log: DataFrame) -> DataFrame:
    """Session lengths in seconds and plays per session of free and paid users: mean and exact percentiles.

    Sessions of visitors without an account don't count.  A session belongs to
    the level of its first action with a user, whatever it changes to later.  A percentile
    is a length or play count that occurs, not a value between two.
    """
    # Missing values rank last.
    order = [part for c in ("ts", "itemInSession", "level") for part in (F.col(c).isNull(), F.col(c).alias(c))]
    first = F.min(F.when(F.col("userId").isNotNull(), F.struct(*order)))
    sessions = (
        log.where("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(first.alias("first"), (F.max("ts") - F.min("ts")).alias("length"), F.count_if(is_play()).alias("plays"))
        .where("first IS NOT NULL")
        .select("first.level", "length", "plays")
    )
    report = sessions.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(F.col("length") / 1000).alias("length_mean"), F.avg("plays").alias("plays_mean")
    )
    for value in ("length", "plays"):
        found = exact_percentiles(sessions, "level", value, SESSION_PERCENTILES)
        wide = found.groupBy(F.col("level").alias("_level")).agg(
            *[F.max(F.when(F.col("percent") == p, F.col(value))).alias(f"{value}_p{p}") for p in SESSION_PERCENTILES]
        )
        report = report.join(wide, F.col("level").eqNullSafe(F.col("_level")), "left").drop("_level")
    return report.select(
        "level",
        "sessions",
        "length_mean",
        *[(F.col(f"length_p{p}") / 1000).alias(f"length_p{p}") for p in SESSION_PERCENTILES],
        "plays_mean",
        *[f"plays_p{p}" for p in SESSION_PERCENTILES],
    )


def approx_session_length_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 session length by Spark's quantile sketch.

    ``accuracy`` bounds the rank error at 1/accuracy of the sessions.
    """
    lengths = log.groupBy("session_id").agg(
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("len")
    )
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(F.count(F.lit(1)).cast("long").alias("sessions"), q.alias("q")).select(
        "sessions",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation, with their state at that moment."""
    cancels = log.where((F.col("page") == "CancelConfirm") & has_user())
    first = cancels.groupBy("userId").agg(F.min("ts").alias("churned_at"))
    rows = log.where(has_user()).join(first, "userId", "inner")
    return rows.groupBy("userId").agg(
        F.max("churned_at").alias("churned_at"),
        F.min(
            F.when(
                (F.col("page") == "CancelConfirm") & (F.col("ts") == F.col("churned_at")),
                F.col("level"),
            )
        ).alias("level"),
        F.count_if(is_play() & (F.col("ts") < F.col("churned_at"))).cast("long").alias("plays_before"),
        F.countDistinct(F.when(F.col("ts") <= F.col("churned_at"), utc_date("ts")))
        .cast("long")
        .alias("active_days"),
    ).select(F.col("userId").alias("user_id"), "churned_at", "level", "plays_before", "active_days")


def paid_conversion_by_cohort(log: DataFrame) -> DataFrame:
    per_user = (
        log.where(has_user())
        .groupBy("userId")
        .agg(
            F.min("registration").alias("registration"),
            F.max(F.col("page") == "SubmitUpgrade").alias("converted"),
        )
        .where(F.col("registration").isNotNull())
    )
    return (
        per_user.groupBy(week_start("registration").alias("cohort_week"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("users"),
            F.count_if(F.col("converted")).cast("long").alias("converted"),
        )
        .withColumn("rate", (F.col("converted") / F.col("users")).cast("double"))
    )


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    """Of users first seen in a week, how many are active in each later week."""
    active = log.where(has_user()).select("userId", week_start("ts").alias("week")).distinct()
    cohort = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("size"))
    last_week = active.select(F.max("week")).scalar()
    counts = (
        active.join(cohort, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).cast("long").alias("active"))
    )
    grid = sizes.select(
        "cohort_week",
        "size",
        F.explode(
            F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))
        ).alias("week_offset"),
    )
    return grid.join(counts, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        F.col("week_offset").cast("int").alias("week_offset"),
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("size")).cast("double").alias("retention"),
    )


def stratified_play_sample(
    log: DataFrame,
    fractions: dict[str | None, float] | None = None,
    default_fraction: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Bernoulli sample of plays with a keep-probability per level.

    Every play, repeats included, is kept independently with the fraction of
    its level (``default_fraction`` for levels not listed, NULL included).
    The draw is a hash of the seed, the row's file and its place there, so a
    rerun over the same files keeps the same rows however they are split.
    ``log`` must therefore be read from files.
    """
    frac = F.lit(default_fraction)
    for level, f in (fractions or {}).items():
        cond = F.col("level").isNull() if level is None else F.col("level") == F.lit(level)
        frac = F.when(cond, F.lit(f)).otherwise(frac)
    return (
        log.where(is_play())
        .where(F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 52)) < frac * (1 << 52))
        .select("userId", "session_id", "itemInSession", "ts", "level", "song", "artist")
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_users(_log(spark, data_dir))


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_users(_log(spark, data_dir))


def weekly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_active_users(_log(spark, data_dir))


def hourly_listening_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_listening_profile(_log(spark, data_dir))


def plays_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_weekday(_log(spark, data_dir))


def listening_time_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_time_daily(_log(spark, data_dir))


def page_counts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_counts_daily(_log(spark, data_dir))


def error_rate_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_daily(_log(spark, data_dir))


def platform_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_breakdown(_log(spark, data_dir))


def plays_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_region(_log(spark, data_dir))


def guest_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_traffic(_log(spark, data_dir))


def free_user_adverts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return free_user_adverts(_log(spark, data_dir))


def heavy_users_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_users_hourly(_log(spark, data_dir))


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_log(spark, data_dir))


def session_length_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_by_level(_log(spark, data_dir))


def approx_session_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_session_length_quantiles(_log(spark, data_dir))


def churned_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churned_users(_log(spark, data_dir))


def paid_conversion_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paid_conversion_by_cohort(_log(spark, data_dir))


def weekly_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention_cohorts(_log(spark, data_dir))


def stratified_play_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_play_sample(_log(spark, data_dir))


# ---------------------------------------------------------------- SQL of the same results

_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_WEEK = "CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, CAST(count(DISTINCT userId) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS BIGINT) AS listeners,
       CAST(count(*) AS BIGINT) AS actions
FROM listen_log GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT {_WEEK} AS week_start, CAST(count(DISTINCT userId) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS BIGINT) AS paid_users
FROM listen_log GROUP BY 1
"""

HOURLY_LISTENING_PROFILE_SQL = """
WITH p AS (SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
                  CASE WHEN isodow(make_timestamp(ts * 1000)) <= 5 THEN 1 ELSE 0 END AS weekday,
                  count(*) AS plays
           FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT hour, weekday, CAST(plays AS BIGINT) AS plays, plays / sum(plays) OVER () AS share FROM p
"""

PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(make_timestamp(ts * 1000)) AS INTEGER) AS dow,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT userId) AS BIGINT) AS listeners,
       CAST(count(DISTINCT {_DAY}) AS BIGINT) AS dates,
       count(*) / count(DISTINCT {_DAY}) AS plays_per_date
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

LISTENING_TIME_DAILY_SQL = f"""
SELECT userId AS user_id, {_DAY} AS day, CAST(count(*) AS BIGINT) AS plays,
       coalesce(sum(length), 0.0) AS seconds
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1, 2
"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT {_DAY} AS day, page, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(DISTINCT userId) AS BIGINT) AS users
FROM listen_log GROUP BY 1, 2
"""

ERROR_RATE_DAILY_SQL = f"""
SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE status = 404 OR page = 'Error') AS BIGINT) AS errors,
       count(*) FILTER (WHERE status = 404 OR page = 'Error') / count(*) AS rate
FROM listen_log GROUP BY 1
"""

PLATFORM_BREAKDOWN_SQL = """
SELECT CASE WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad')
                 OR contains(userAgent, 'iOS') THEN 'ios'
            WHEN contains(userAgent, 'Android') THEN 'android'
            WHEN contains(userAgent, 'Windows') THEN 'windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'mac'
            WHEN contains(userAgent, 'Linux') THEN 'linux'
            ELSE 'other' END AS platform,
       CAST(count(DISTINCT userId) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(*) AS BIGINT) AS actions
FROM listen_log GROUP BY 1
"""

PLAYS_BY_REGION_SQL = """
SELECT CASE WHEN contains(location, ', ') THEN trim(string_split(location, ', ')[-1]) END AS region,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT userId) AS BIGINT) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

GUEST_TRAFFIC_SQL = f"""
SELECT {_DAY} AS day, auth, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE page = 'SubmitRegistration') AS BIGINT) AS registrations
FROM listen_log WHERE userId IS NULL GROUP BY 1, 2
"""

FREE_USER_ADVERTS_SQL = f"""
SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS adverts,
       CAST(count(DISTINCT userId) AS BIGINT) AS users,
       CASE WHEN count(DISTINCT userId) > 0 THEN count(userId) / count(DISTINCT userId) END AS per_user
FROM listen_log WHERE page = 'Advert' AND level = 'free' GROUP BY 1
"""

HEAVY_USERS_HOURLY_SQL = """
SELECT userId AS user_id, date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, max(userId) AS user_id, min(ts) AS started, max(ts) AS ended,
       (max(ts) - min(ts)) / 1000.0 AS duration_s, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                               THEN (song, artist) END) AS BIGINT) AS songs
FROM listen_log GROUP BY session_id
"""

CHURNED_USERS_SQL = f"""
WITH c AS (SELECT userId, min(ts) AS churned_at FROM listen_log
           WHERE page = 'CancelConfirm' AND userId IS NOT NULL GROUP BY userId)
SELECT c.userId AS user_id, c.churned_at,
       min(CASE WHEN l.page = 'CancelConfirm' AND l.ts = c.churned_at THEN l.level END) AS level,
       CAST(count(*) FILTER (WHERE l.page = 'NextSong' AND l.ts < c.churned_at) AS BIGINT) AS plays_before,
       CAST(count(DISTINCT CASE WHEN l.ts <= c.churned_at THEN CAST(make_timestamp(l.ts * 1000) AS DATE) END)
            AS BIGINT) AS active_days
FROM c JOIN listen_log l ON l.userId = c.userId
GROUP BY c.userId, c.churned_at
"""

PAID_CONVERSION_BY_COHORT_SQL = """
WITH u AS (SELECT userId, min(registration) AS reg, bool_or(page = 'SubmitUpgrade') AS conv
           FROM listen_log WHERE userId IS NOT NULL GROUP BY userId)
SELECT CAST(date_trunc('week', make_timestamp(reg * 1000)) AS DATE) AS cohort_week,
       CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS rate
FROM u WHERE reg IS NOT NULL GROUP BY 1
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, {_WEEK} AS week FROM listen_log WHERE userId IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY cohort_week),
g AS (SELECT s.cohort_week, s.size, o.off AS week_offset FROM s,
      LATERAL (SELECT unnest(range(0, CAST((SELECT max(week) FROM a) - s.cohort_week AS INTEGER) // 7 + 1)) AS off) o),
n AS (SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS active
      FROM a JOIN c USING (userId) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset,
       CAST(coalesce(n.active, 0) AS BIGINT) AS active, coalesce(n.active, 0) / g.size AS retention
FROM g LEFT JOIN n ON n.cohort_week = g.cohort_week AND n.week_offset = g.week_offset
"""

SESSION_LENGTH_BY_LEVEL_SQL = """
WITH firsts AS (SELECT session_id, level FROM listen_log WHERE userId IS NOT NULL AND session_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, itemInSession, level) = 1),
s AS (SELECT session_id, (max(ts) - min(ts)) / 1000.0 AS length, count(*) FILTER (page = 'NextSong') AS plays
      FROM listen_log GROUP BY session_id)
SELECT level, count(*) AS sessions, avg(length) AS length_mean,
       quantile_disc(length, 0.25) AS length_p25, quantile_disc(length, 0.5) AS length_p50,
       quantile_disc(length, 0.75) AS length_p75, quantile_disc(length, 0.9) AS length_p90,
       avg(plays) AS plays_mean,
       quantile_disc(plays, 0.25) AS plays_p25, quantile_disc(plays, 0.5) AS plays_p50,
       quantile_disc(plays, 0.75) AS plays_p75, quantile_disc(plays, 0.9) AS plays_p90
FROM firsts JOIN s USING (session_id) GROUP BY level
"""
