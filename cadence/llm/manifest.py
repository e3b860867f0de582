"""Merkle manifest of a document table: one root, and a proof for every row.

Each row becomes a leaf.  The leaves of a language form a tree whose parents
join up to eight consecutive nodes, and the languages' roots form a tree of
the same kind above them.  To build a parent, conditional aggregates spread
its children into eight columns; the columns joined give the parent's digest, and
the columns without a child's own give that child's siblings.  A row's
siblings on all levels prove that it belongs to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import scratch_path
from cadence.sources.tables import read_table

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]
PARENT = f"at div {FANOUT}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row's values, each ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared folder and read again, so that nothing before them is computed twice."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """Add ``number``, which counts the rows from 0 in the order of the given columns.

    Rows are sorted in ranges, and each range is shifted by the rows of the
    ranges before.  Rows that are equal in all columns may span several ranges.
    """
    spread = df.withColumn("_tie", F.monotonically_increasing_id())
    ranges = spread.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    ranges = ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at"))
    rows = stored(ranges, purpose)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, so never more than there were tasks.
    shifts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first")).select(
        "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return rows.join(F.broadcast(shifts), "_range").withColumn("number", F.col("_at") + F.col("_shift")).drop("_range", "_at", "_shift")


def parents(nodes: DataFrame) -> DataFrame:
    """One row for every eight consecutive nodes of a tree, with the children's digests in columns.

    ``nodes`` has ``tree``, ``at`` (0 to ``nodes`` - 1), ``nodes`` and ``digest``; so has
    the result, one level up.  A tree that has one node left has no parents.
    """
    slots = [F.max(F.when(F.col("at") % FANOUT == i, F.col("digest"))).alias(s) for i, s in enumerate(SLOTS)]
    groups = nodes.where("nodes > 1").groupBy("tree", F.expr(PARENT).alias("parent"))
    above = groups.agg(F.max("nodes").alias("nodes"), *slots)
    return above.select(
        "tree",
        F.col("parent").alias("at"),
        F.expr(f"(nodes + {FANOUT - 1}) div {FANOUT}").alias("nodes"),
        F.sha2(F.concat_ws("", *SLOTS), 256).alias("digest"),
        *SLOTS,
    )


def grow(leaves: DataFrame, most: int, purpose: str) -> list[DataFrame]:
    """All levels of the trees above ``leaves``, from the lowest; ``most`` is the leaf count of the largest tree."""
    levels, below = [], leaves
    while most > 1:
        below = stored(parents(below), purpose)
        levels.append(below)
        most = -(-most // FANOUT)
    return levels


def with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add ``path`` to the leaves: the siblings before and after the node, level by level up to the root.

    ``tops`` has for each ``tree`` the ``path`` from its own root upwards.  Other columns of both are kept.
    """
    slot = F.col("at") % FANOUT
    before = F.concat_ws("", *[F.when(slot > i, F.col(f"upper_{s}")) for i, s in enumerate(SLOTS)])
    after = F.concat_ws("", *[F.when(slot < i, F.col(f"upper_{s}")) for i, s in enumerate(SLOTS)])
    siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for nodes in [*reversed(levels), leaves]:
        placed = nodes.where("nodes = 1").join(tops, "tree")
        if above is not None:
            upper = above.select(
                "tree", F.col("at").alias("parent"), *kept, *[F.col(c).alias(f"upper_{c}") for c in ["path", *SLOTS]]
            )
            children = nodes.where("nodes > 1").withColumn("parent", F.expr(PARENT)).join(upper, ["tree", "parent"])
            path = F.concat(siblings, "upper_path").alias("path")
            placed = placed.unionByName(children.select(*nodes.columns, *kept, path))
        above = placed
    return above


def roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(``tree``, ``digest``) of the last node of each tree."""
    last = leaves.where("nodes = 1").select("tree", "digest")
    for nodes in levels:
        last = last.unionByName(nodes.where("nodes = 1").select("tree", "digest"))
    return last


def prove(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows of ``lang``, ``doc_id``, ``digest`` and any ``altered``.

    Trees follow each other by language (null first, then by UTF-8 bytes),
    leaves by id (null first); rows with equal ids are ordered by digest, so repeated rows and
    ids are proven like any others.  An empty table gives an empty result.
    """
    rows = numbered(leaves, ["lang", "doc_id", "digest"], "leaves")
    counted = rows.groupBy("lang").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    languages = numbered(counted, ["tree"], "languages").withColumnRenamed("number", "place")
    trees, most = languages.agg(F.count(F.lit(1)), F.max("nodes")).first()
    low = rows.alias("r").join(languages.alias("l"), F.expr("r.lang <=> l.lang")).select(
        "tree", (F.col("number") - F.col("tree")).alias("at"), "nodes", *[F.col(f"r.{c}") for c in leaves.columns]
    )
    levels = grow(low, most or 0, "nodes")
    tops = languages.select("tree", "place").join(roots(low, levels), "tree")
    high = tops.select(
        F.lit(0).alias("tree"), F.col("place").alias("at"), F.lit(trees).alias("nodes"), "digest", F.col("tree").alias("language")
    )
    high_levels = grow(high, trees, "upper-nodes")
    start = roots(high, high_levels).select(
        "tree", F.col("digest").alias("root"), F.expr("cast(array() AS array<struct<before: string, after: string>>)").alias("path")
    )
    subroots = with_paths(high, high_levels, start).select(
        F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", "path"
    )
    return with_paths(low, levels, subroots).select(*leaves.columns, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """Root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level.before, node, level.after))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, checked against the root after the texts of a third of the documents were altered.

    Altered texts have their capital letters A to Z in lower case.  A document is
    verified if its digest, folded with its siblings, gives the root.
    """
    docs = read_table(spark, data_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 0
    lowered = F.translate("text", UPPER, LOWER)
    leaves = docs.select(
        "lang",
        "doc_id",
        leaf_digest([*others, F.col("text")]).alias("digest"),
        F.when(altered, leaf_digest([*others, lowered])).alias("altered"),
    )
    path = F.col("path")
    siblings = F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), "")
    return (
        prove(leaves)
        .select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            F.sha2(siblings, 256).alias("proof_sha256"),
            folded(F.coalesce("altered", "digest"), path).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
