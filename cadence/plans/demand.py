"""Demand reports: how many listen at once, and how often artists will be played next week."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.timefn import epoch_ms_to_timestamp
from cadence.operators.facts import fact_counts, is_play
from cadence.sources import tables

HOUR, DAY = 3600, 86_400
WEEK_MS = 7 * DAY * 1000
FORECAST_WEEK = date(2018, 12, 31)


def peak_concurrent_listeners(log: DataFrame) -> DataFrame:
    """Each UTC day's greatest number of users with a running play, and the first second that had it.

    A play runs from its start, floored to whole seconds, for its length.
    Overlapping plays of one user count once.  Plays without a user or a
    finite length above 0 are left out.  Days are those on which a play starts.

    Plays are cut at full hours, and of those that a user starts in the same
    second only the longest stays.  So a user has at most 3,600 rows for an
    hour, and a day at most 86,400 changes, however large the log is.
    """
    plays = log.where(is_play() & F.col("userId").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf"))).select(
        "userId", F.floor(F.col("ts") / 1000).alias("start"), "length"
    )
    last = plays.agg(F.max("start")).first()[0] or 0
    horizon = (last // DAY + 1) * DAY  # no later day is reported
    plays = plays.withColumn("end", F.col("start") + F.ceil(F.least("length", F.lit(horizon) - F.col("start"))))
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    pieces = (
        plays.select("userId", "start", "end", F.explode(hours).alias("hour"))
        .groupBy("userId", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"))
        .agg(F.max(F.least("end", (F.col("hour") + 1) * HOUR)).alias("end"))
    )
    earlier = Window.partitionBy("userId", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    change = lambda second, by: F.struct(F.col(second).alias("second"), F.lit(by).alias("by"))
    changes = new.select(F.inline(F.array(change("start", 1), change("end", -1))))
    # Each day with a play also has its first second, at which plays of the day before may still run.
    days = plays.select((F.floor(F.col("start") / DAY) * DAY).alias("second")).distinct()
    changes = changes.unionByName(days.withColumn("by", F.lit(0))).groupBy("second").agg(F.sum("by").alias("by"))
    changes = changes.withColumn("at_day", F.floor(F.col("second") / DAY) * DAY)
    opening = changes.groupBy("at_day").agg(F.sum("by").alias("by")).select(
        "at_day", (F.sum("by").over(Window.orderBy("at_day")) - F.col("by")).alias("opening")
    )
    within_day = Window.partitionBy("at_day").orderBy("second")
    peak = (
        changes.withColumn("so_far", F.sum("by").over(within_day))
        .groupBy("at_day")
        .agg(F.max(F.struct("so_far", (-F.col("second")).alias("before"))).alias("peak"))
    )
    at = epoch_ms_to_timestamp(-F.col("peak.before") * 1000)
    return (
        peak.join(opening, "at_day")
        .join(days.withColumnRenamed("second", "at_day"), "at_day", "left_semi")
        .select(F.to_date(at).alias("day"), (F.col("peak.so_far") + F.col("opening")).alias("peak_listeners"), at.alias("peak_at"))
    )


def forecast_artist_plays(log: DataFrame, catalog: DataFrame, week: date = FORECAST_WEEK, weeks: int = 8, decay: float = 0.85) -> DataFrame:
    """Each artist's expected plays in the seven days from ``week`` on, beside those it then had.

    The forecast is the mean of the ``weeks`` weeks before (fewer if the log
    is younger), each counting ``decay`` times the one after it.  It rests on
    earlier rows only.  Artists are those played before ``week``; one not played
    in these weeks has the forecast 0.
    """
    start = int(datetime(week.year, week.month, week.day, tzinfo=timezone.utc).timestamp()) * 1000
    # Weeks before the forecast week; 0 is that week itself.
    age = -F.floor((F.col("ts") - start) / WEEK_MS)
    log = log.where(is_play() & (F.col("ts") < start + WEEK_MS))
    oldest = log.agg(F.max(age)).first()[0] or 0
    total = sum(decay**a for a in range(1, min(weeks, max(oldest, 1)) + 1))
    weight = F.when(F.col("age").between(1, weeks), F.pow(F.lit(decay), F.col("age"))).otherwise(0.0)
    return (
        fact_counts(log.withColumn("age", age), catalog, ["age"], ["artist_id"])
        .groupBy("artist_id")
        .agg(
            (F.sum(F.col("facts") * weight) / total).alias("forecast"),
            F.sum(F.when(F.col("age") == 0, F.col("facts")).otherwise(0)).cast("long").alias("plays"),
            F.max("age").alias("first"),
        )
        .where("first > 0")
        .drop("first")
    )


def peak_concurrent_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_listeners(tables.listen_log(spark, data_dir))


def forecast_artist_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_artist_plays(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


PEAK_CONCURRENT_LISTENERS_SQL = """
WITH plays AS (
    SELECT userId, ts // 1000 AS start, length FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND isfinite(length) AND length > 0
), running AS (
    SELECT DISTINCT userId, unnest(range(start, start + ceil(length)::BIGINT)) AS second FROM plays
), listeners AS (
    SELECT second, count(*) AS n FROM running GROUP BY second
)
SELECT (make_timestamp(second * 1000000))::DATE AS day, max(n) AS peak_listeners,
       make_timestamp(1000000 * arg_max(second, (n, -second))) AS peak_at
FROM listeners
WHERE second // 86400 IN (SELECT start // 86400 FROM plays)
GROUP BY day
"""
