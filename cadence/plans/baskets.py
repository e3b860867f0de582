"""Co-listening: song pairs per session, frequent song sets, similar users.

A session's basket is the set of distinct song_ids among its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.facts import fact_counts
from cadence.operators.overlap import most_similar_sets
from cadence.plans.star import FACTS_CTE
from cadence.session import checkpoint_root
from cadence.sources import tables


def session_baskets(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (session_id, song_id) pairs that hold facts."""
    return fact_counts(log, catalog, ["session_id"], ["song_id"]).select("session_id", "song_id").distinct()


def session_song_pairs(log: DataFrame, catalog: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Unordered song pairs found together in at least ``min_sessions`` baskets.

    A-priori pruning first: a pair can only reach the threshold if each of
    its songs does, so baskets are cut to songs in at least
    ``min_sessions`` baskets before pairs are formed.
    """
    # Baskets feed both the song support and the pairs: computed once.
    checkpoint_root(log.sparkSession)
    baskets = session_baskets(log, catalog).checkpoint()
    frequent = (
        baskets.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= min_sessions) & F.col("song_id").isNotNull())
        .select("song_id", F.monotonically_increasing_id().alias("song"))
        .checkpoint()
    )
    # Pairs are many, so each is one number; those found often enough get their song_ids back.
    # Spark's ids count from 2^33 times the partition; dealt out in turn they are small.
    partition, place = F.shiftright("song", 33), F.col("song").bitwiseAND((1 << 33) - 1)
    partitions = frequent.agg(F.coalesce(F.max(partition), F.lit(0)) + 1).first()[0]
    frequent = frequent.select("song_id", (place * partitions + partition).alias("song"))
    kept = baskets.join(frequent, "song_id").select("session_id", "song").repartition("session_id")
    a = kept.withColumnRenamed("song", "x")
    b = kept.withColumnRenamed("song", "y")
    pairs = (
        a.join(b, "session_id")
        .where(F.col("x") < F.col("y"))
        .groupBy((F.shiftleft("x", 32) + F.col("y")).alias("pair"))
        .agg(F.count(F.lit(1)).cast("long").alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
        .select(F.shiftright("pair", 32).alias("x"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("y"), "sessions")
    )
    named = pairs.join(frequent.select(F.col("song").alias("x"), F.col("song_id").alias("s")), "x").join(
        frequent.select(F.col("song").alias("y"), F.col("song_id").alias("t")), "y"
    )
    return named.select(F.least("s", "t").alias("song_a"), F.greatest("s", "t").alias("song_b"), "sessions")


def frequent_song_sets(log: DataFrame, catalog: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Song sets of every size contained in at least ``min_support`` of the baskets.

    Distributed FP-Growth (Spark ML) over per-session baskets.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = session_baskets(log, catalog).groupBy("session_id").agg(
        F.collect_set("song_id").alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("support")
    )


def user_similarity(log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` most similar users by Jaccard overlap of played artists."""
    sets = (
        fact_counts(log.where(F.col("userId").isNotNull()), catalog, ["userId"], ["artist_id"])
        .select(F.col("userId").cast("long").alias("owner"), F.col("artist_id").alias("item"))
        .distinct()
    )
    # The sets are numbered and then compared: computed once.
    checkpoint_root(log.sparkSession)
    return most_similar_sets(sets.checkpoint(), k).select(
        F.col("owner").cast("int").alias("user_id"), "rank", F.col("other").cast("int").alias("other_user_id"), "similarity"
    )


def session_song_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_song_pairs(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def frequent_song_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_song_sets(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def user_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_similarity(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


SESSION_SONG_PAIRS_SQL = f"""
WITH {FACTS_CTE},
b AS (SELECT DISTINCT session_id, song_id FROM facts)
SELECT x.song_id AS song_a, y.song_id AS song_b, CAST(count(*) AS BIGINT) AS sessions
FROM b x JOIN b y ON x.session_id = y.session_id AND x.song_id < y.song_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

USER_SIMILARITY_SQL = f"""
WITH {FACTS_CTE},
s AS (SELECT DISTINCT userId AS u, artist_id FROM facts WHERE userId IS NOT NULL),
n AS (SELECT u, count(*) AS size FROM s GROUP BY u),
o AS (SELECT x.u, y.u AS v, count(*) AS inter FROM s x JOIN s y ON x.artist_id = y.artist_id AND x.u <> y.u
      GROUP BY 1, 2),
j AS (SELECT o.u, o.v, o.inter / (nu.size + nv.size - o.inter) AS similarity
      FROM o JOIN n nu ON nu.u = o.u JOIN n nv ON nv.u = o.v),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY similarity DESC, v) AS rank FROM j)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, v AS other_user_id, similarity FROM r WHERE rank <= 5
"""
