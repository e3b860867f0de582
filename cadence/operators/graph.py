"""Iterative graph algorithms over edge DataFrames.

Vertices and edges stay distributed; each iteration is a join of the edge
list with the current vertex values plus an aggregate.  Lineage is cut
with ``checkpoint()`` (to the shared ``spark.checkpoint.dir``) every few
iterations so plans stay small and a lost executor recomputes at most a
few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_root

CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def _by_node(df: DataFrame, node: str) -> DataFrame:
    """The rows hashed to tasks, and sorted, by a node.

    Two tables placed so meet where they are: joining them in every round takes no broadcast,
    which would pass all nodes through the driver each time, and no shuffle of the edges.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, node).sortWithinPartitions(node)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``nodes`` has column ``id``; ``edges`` has ``src``, ``dst``, ``w``.
    rank(v) = (1 - d)/N + d * (sum_u rank(u) * w(u,v)/out(u) + dangling/N).
    Iterates until the L1 change is below ``tol``.
    """
    checkpoint_root(nodes.sparkSession)
    # Numbers stand for the ids, which may be long texts, while ranks are passed on.
    numbered = nodes.select("id", F.monotonically_increasing_id().alias("node")).checkpoint()
    n = numbered.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    number = lambda end, name: numbered.select(F.col("id").alias(end), F.col("node").alias(name)).hint("merge")
    edges = _by_node(edges.join(number("src", "node"), "src").select("node", "dst", "w"), "node").checkpoint()
    out = edges.groupBy("node").agg(F.sum("w").alias("out"))
    links = edges.join(out.hint("merge"), "node").join(number("dst", "to"), "dst")
    links = _by_node(links.select("node", "to", (F.col("w") / F.col("out")).alias("p")), "node").checkpoint()
    ranks = _by_node(numbered.select("node"), "node").join(out.hint("merge"), "node", "left")
    ranks = ranks.select("node", F.col("out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.select(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    held = None
    for i in range(1, max_iter + 1):
        contrib = (
            links.join(ranks.select("node", "rank").hint("merge"), "node")
            .groupBy(F.col("to").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = ranks.join(contrib.hint("merge"), "node", "left").select(
            "node",
            "has_out",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
            F.col("rank").alias("_old"),
        ).persist()
        # One action per round: the L1 change and the next round's dangling mass.
        delta, dangling = new.select(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))),
        ).first()
        delta, dangling = delta or 0.0, dangling or 0.0
        if held is not None:
            held.unpersist()
        held, ranks = new, _cut(new.drop("_old"), i)
        if delta < tol:
            break
    return numbered.join(ranks.hint("merge"), "node").select("id", "rank")


def star_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected edges (``a``, ``b``): rows (``id``, ``label``).

    ``label`` is the least id of the component; only ids that have an edge to
    another id appear.  Alternating star contraction: first every node hands
    its larger neighbours to the least node it knows, then its smaller ones.
    The edge list shrinks to one star per component in a number of passes
    that grows with the logarithm of its size, so long chains settle too.
    Edges with a null end are ignored.  No node's neighbours are gathered in
    one place: each pass is a minimum per node joined back to the edges.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        # One fingerprint of the whole edge set tells whether a pass changed it.
        after = stars.select(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
                stars.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct()
            )
        before = after
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")
        ).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        stars = smaller.distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (``id``) with the least node id of its connected component."""
    found = star_components(edges)
    return nodes.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def label_propagation(nodes: DataFrame, edges: DataFrame, max_iter: int = 10) -> DataFrame:
    """Communities by synchronous weighted label propagation.

    Undirected weighted edges (``a``, ``b``, ``w``).  Each round every node
    adopts the label carrying the greatest total edge weight among its
    neighbours (ties to the least label); isolated nodes keep their own.
    Stops when no label changes or after ``max_iter`` rounds.
    """
    both = edges.select("a", "b", "w").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w")
    )
    both = _cut(_by_node(both.groupBy("a", "b").agg(F.sum("w").alias("w")), "b"), 0)
    labels = _cut(_by_node(nodes.select("id", F.col("id").alias("label")), "id"), 0)
    best = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("offer").asc())
    for i in range(1, max_iter + 1):
        scores = (
            both.join(labels.select(F.col("id").alias("b"), F.col("label").alias("offer")).hint("merge"), "b")
            .groupBy(F.col("a").alias("id"), "offer")
            .agg(F.sum("w").alias("score"))
        )
        chosen = scores.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("id", "offer")
        new = labels.join(chosen.hint("merge"), "id", "left").select(
            "id", F.coalesce("offer", "label").alias("label"), F.col("label").alias("_old")
        )
        new = _cut(new, i) if i % CHECKPOINT_EVERY == 0 else new.cache()
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            break
    return labels
