"""Ordered window work that stays parallel when one key holds a huge share of rows.

Windows partitioned by a key put all of a key's rows in one task.  Here a
key with more than ``rows_per_chunk`` rows is cut into chunks by ranges of
its ordering value; windows run per (key, chunk), and the values that cross
a chunk boundary (the previous row, a running total, the latest anchor) are
carried in from a small per-chunk summary ordered by chunk.  Ordinary keys
form a single chunk, so for them the plan is the plain window.

Hot keys are found with one partial aggregate, run when the plan is built.  There
can be at most ``rows / rows_per_chunk`` of them, which bounds what the driver gets and the broadcast of their
chunk widths.  Without any, the plan is a plain window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 5_000_000


def with_chunks(df: DataFrame, key: str, order: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary keys, an order-range number for hot keys; ``df`` as it is if no key is hot.

    Equal ordering values always share a chunk, and chunk numbers grow with
    the ordering value.
    """
    stats = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
        .where((F.col("_n") > rows_per_chunk) & F.col(key).isNotNull())
        .select(
            key,
            "_lo",
            ((F.col("_hi") - F.col("_lo") + F.lit(1)) / F.ceil(F.col("_n") / F.lit(rows_per_chunk))).alias("_width"),
        )
    )
    found = stats.collect()
    if not found:
        return df
    # At most one row for each rows_per_chunk input rows, so it stays small enough to broadcast.
    hot = F.broadcast(df.sparkSession.createDataFrame(found, stats.schema))
    joined = df.join(hot, key, "left")
    chunk = F.when(F.col("_width").isNull(), F.lit(0)).otherwise(
        F.floor((F.col(order) - F.col("_lo")) / F.col("_width")).cast("long")
    )
    return joined.withColumn("_chunk", chunk.cast("long")).drop("_lo", "_width")


def neighbor_values(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    direction: str = "previous",
    rows_per_chunk: int = ROWS_PER_CHUNK,
    keep_chunk: bool = False,
) -> DataFrame:
    """Add ``_prev_<v>`` (or ``_next_<v>``) for each value: the neighbouring row's value.

    Rows are ordered per ``key`` by the ``order`` columns, ascending; the
    first of them is numeric and cuts hot keys into chunks.  The first (or
    last) row of a key gets NULLs.
    """
    tag = "_prev_" if direction == "previous" else "_next_"
    chunked = with_chunks(df, key, order[0], rows_per_chunk)
    forward = [F.col(c).asc() for c in order]
    backward = [F.col(c).desc() for c in order]
    scan, tail_first = (forward, backward) if direction == "previous" else (backward, forward)
    if "_chunk" not in chunked.columns:
        beside = Window.partitionBy(key).orderBy(*scan)
        return df.select("*", *[F.lag(v).over(beside).alias(f"{tag}{v}") for v in values])
    part = Window.partitionBy(key, "_chunk")
    inner = chunked.select(
        "*",
        *[F.lag(v).over(part.orderBy(*scan)).alias(f"_w{v}") for v in values],
        (F.row_number().over(part.orderBy(*scan)) == 1).alias("_edge"),
        (F.row_number().over(part.orderBy(*tail_first)) == 1).alias("_tail_row"),
    )
    # The last row of each chunk in scan direction is carried into the next chunk.
    tails = inner.where(F.col("_tail_row")).select(key, "_chunk", F.struct(*values).alias("_tail"))
    chunk_seq = F.col("_chunk").asc() if direction == "previous" else F.col("_chunk").desc()
    carry = tails.select(
        key, "_chunk", F.lag("_tail").over(Window.partitionBy(key).orderBy(chunk_seq)).alias("_carry")
    )
    joined = inner.join(carry, [key, "_chunk"], "left")
    keep = [*df.columns, "_chunk"] if keep_chunk else list(df.columns)
    return joined.select(
        *keep,
        *[
            F.when(F.col("_edge"), F.col("_carry").getField(v)).otherwise(F.col(f"_w{v}")).alias(f"{tag}{v}")
            for v in values
        ],
    )


def running_count(df: DataFrame, key: str, order: Sequence[str], flag: str, name: str) -> DataFrame:
    """Add ``name``: the running sum of the 0/1 ``flag`` per key in order.

    ``df`` carries ``_chunk`` if it has hot keys (see :func:`with_chunks`).
    """
    if "_chunk" not in df.columns:
        so_far = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(flag).over(so_far).cast("int"))
    w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.withColumn("_run", F.sum(flag).over(w))
    totals = df.groupBy(key, "_chunk").agg(F.sum(flag).alias("_tot"))
    before = totals.select(
        key,
        "_chunk",
        F.coalesce(
            F.sum("_tot").over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return inner.join(before, [key, "_chunk"], "left").withColumn(
        name, (F.col("_run") + F.col("_offset")).cast("int")
    ).drop("_run", "_offset")


def latest_before(
    df: DataFrame,
    key: str,
    position: str,
    value: str,
    name: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at a strictly smaller position of the key."""
    chunked = with_chunks(df, key, position, rows_per_chunk)
    if "_chunk" not in chunked.columns:
        before = Window.partitionBy(key).orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.last(value, ignorenulls=True).over(before))
    w = Window.partitionBy(key, "_chunk").orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("_in", F.last(value, ignorenulls=True).over(w))
    tails = chunked.where(F.col(value).isNotNull()).groupBy(key, "_chunk").agg(
        F.max_by(value, position).alias("_tail")
    )
    # Chunks without anchors still need the carry of the chunks before them.
    chunks = chunked.select(key, "_chunk").distinct()
    all_chunks = chunks.join(tails, [key, "_chunk"], "left")
    carry = all_chunks.select(
        key,
        "_chunk",
        F.last("_tail", ignorenulls=True)
        .over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        inner.join(carry, [key, "_chunk"], "left")
        .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_in", "_carry", "_chunk")
    )
