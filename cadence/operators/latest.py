"""Rows at each key's greatest ordering value, keeping every tie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Rows whose ``order`` equals the greatest ``order`` of their key.

    Rows with a NULL key or NULL ``order`` never qualify (a key whose orders
    are all NULL is absent).  Ties all survive.  The filter on ``rank() == 1``
    plans as a ``WindowGroupLimit``: each map task keeps only its own
    maximal rows per key before the shuffle, so even a key holding a third
    of all rows sends little data across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cond = F.col(order).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (
        df.where(cond)
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
