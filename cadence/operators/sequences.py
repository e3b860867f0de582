"""Ordered operations within a user's or a session's timeline.

* :func:`split_by_gap` -- re-cut a timeline into sessions at inactivity gaps
* :func:`attribute_to_previous` -- as-of lookup of the latest earlier row of
  another kind in the same group (e.g. the play a rating refers to)
* :func:`next_in_group` -- the following distinct position's value

All run on :mod:`cadence.operators.chunks`, so a key holding a huge share
of the rows is processed by many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.chunks import ROWS_PER_CHUNK, latest_before, neighbor_values, running_count


def split_by_gap(
    df: DataFrame,
    key: str,
    order: str,
    gap: int,
    session_name: str = "session_no",
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Number each key's rows into sessions split where ``order`` jumps by > ``gap``.

    A new session starts at a key's first row and at every row whose order
    value exceeds the previous row's by more than ``gap``; equal values
    never split.  Adds ``session_name`` (1, 2, ... in order).
    """
    prev = neighbor_values(df, key, [order], [order], "previous", rows_per_chunk, keep_chunk=True)
    flagged = prev.withColumn(
        "_start",
        F.when(
            F.col(f"_prev_{order}").isNull() | ((F.col(order) - F.col(f"_prev_{order}")) > gap), 1
        ).otherwise(0),
    ).drop(f"_prev_{order}")
    numbered = running_count(flagged, key, [order], "_start", session_name)
    return numbered.drop("_start", "_chunk")


def previous_values(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Add ``_prev_<v>``: each value of the previous row of the key in order."""
    return neighbor_values(df, key, order, values, "previous", rows_per_chunk)


def attribute_to_previous(
    events: DataFrame,
    anchors: DataFrame,
    group: str,
    position: str,
    anchor_value: Column,
    value_name: str = "anchor",
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Attach to each event the value of the latest anchor strictly before it.

    ``events`` and ``anchors`` share the ``group`` and ``position`` columns;
    an event at position p in group g gets ``anchor_value`` of the anchor of
    g with the greatest position < p (NULL without one).  Both sides are
    unioned and scanned once per group (chunk) in position order, so no
    pairs of rows are ever formed.
    """
    ev = events.select(
        F.col(group).alias("_g"), F.col(position).alias("_p"), F.lit(None).alias("_v"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_event"),
    )
    an = anchors.select(
        F.col(group).alias("_g"), F.col(position).alias("_p"), anchor_value.alias("_v"),
        F.lit(None).cast(ev.schema["_event"].dataType).alias("_event"),
    )
    both = ev.withColumn("_v", F.col("_v").cast(an.schema["_v"].dataType)).unionByName(an)
    found = latest_before(both, "_g", "_p", "_v", "_prev", rows_per_chunk)
    return found.where(F.col("_event").isNotNull()).select("_event.*", F.col("_prev").alias(value_name))


def next_in_group(
    df: DataFrame,
    group: str,
    position: str,
    value: str,
    names: Sequence[str] = ("next_position", "next_value"),
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Per distinct (group, position): the next position in the group and its value.

    Rows sharing a position are collapsed first (least ``value``), so copies
    of a row never count as each other's successor.
    """
    distinct = df.groupBy(group, position).agg(F.min(value).alias(value))
    nxt = neighbor_values(distinct, group, [position], [position, value], "next", rows_per_chunk)
    return nxt.select(
        group,
        position,
        value,
        F.col(f"_next_{position}").alias(names[0]),
        F.col(f"_next_{value}").alias(names[1]),
    )
