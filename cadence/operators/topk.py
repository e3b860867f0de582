"""Top-k selections with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a gap-free rank 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group with a gap-free rank 1..k.

    ``row_number() <= k`` plans with a map-side ``WindowGroupLimit``.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_name, F.row_number().over(w).cast("int"))
        .where(F.col(rank_name) <= k)
    )
