"""The artist transition graph and its analyses.

Within a session, plays ordered by ``itemInSession`` form a path; each play
followed by a play of different artist text is a transition between the two
artists.  Nodes are all artists of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.chunks import neighbor_values
from cadence.operators.facts import is_play
from cadence.operators.graph import connected_components, label_propagation, pagerank
from cadence.sources import tables


def artist_plays(log: DataFrame) -> DataFrame:
    return log.where(is_play() & F.col("artist").isNotNull()).select("session_id", "itemInSession", "artist")


def artist_transitions(log: DataFrame) -> DataFrame:
    """Directed transition counts (src, dst, w) between different artists."""
    plays = artist_plays(log)
    nxt = neighbor_values(plays, "session_id", ["itemInSession"], ["artist"], "next").select(
        F.col("artist").alias("src"), F.col("_next_artist").alias("dst")
    )
    return (
        nxt.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("long").alias("w"))
    )


def artist_nodes(log: DataFrame) -> DataFrame:
    return artist_plays(log).select(F.col("artist").alias("id")).distinct()


def artist_pagerank(log: DataFrame, damping: float = 0.85) -> DataFrame:
    ranks = pagerank(artist_nodes(log), artist_transitions(log), damping=damping)
    return ranks.select(F.col("id").alias("artist"), F.col("rank").cast("double").alias("rank"))


def _undirected(log: DataFrame, min_transitions: int) -> DataFrame:
    t = artist_transitions(log)
    pair = t.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    ).groupBy("a", "b").agg(F.sum("w").alias("w"))
    return pair.where(F.col("w") >= min_transitions)


def artist_components(log: DataFrame, min_transitions: int = 2) -> DataFrame:
    """Connected clusters of artists joined by at least ``min_transitions`` transitions."""
    labels = connected_components(artist_nodes(log), _undirected(log, min_transitions))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist"), F.col("label").alias("component"), "size"
    )


def artist_communities(log: DataFrame, min_transitions: int = 2, rounds: int = 10) -> DataFrame:
    """Communities of artists listeners move between (weighted label propagation).

    Edges are artist pairs with at least ``min_transitions`` transitions in
    either direction, weighted by the count.  Returns (artist, community,
    size), community being the label the artist settled on.
    """
    labels = label_propagation(artist_nodes(log), _undirected(log, min_transitions), max_iter=rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist"), F.col("label").alias("community"), "size"
    )


def artist_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_pagerank(tables.listen_log(spark, data_dir))


def artist_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_components(tables.listen_log(spark, data_dir))


def artist_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_communities(tables.listen_log(spark, data_dir))


ARTIST_COMPONENTS_SQL = """
WITH RECURSIVE p AS (SELECT session_id, itemInSession, artist FROM listen_log
                     WHERE page = 'NextSong' AND artist IS NOT NULL),
t AS (SELECT artist AS src, lead(artist) OVER (PARTITION BY session_id ORDER BY itemInSession) AS dst FROM p),
e AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM t
      WHERE dst IS NOT NULL AND src <> dst GROUP BY 1, 2 HAVING count(*) >= 2),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT DISTINCT artist AS id FROM p),
reach(id, r) AS (SELECT id, id FROM nodes UNION SELECT reach.id, u.b FROM reach JOIN u ON u.a = reach.r),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT id AS artist, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""
