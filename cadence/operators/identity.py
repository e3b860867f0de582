"""Surrogate keys for appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_identity(df: DataFrame, name: str, seed: int = 0, step: int = 1) -> DataFrame:
    """Add a unique, non-NULL bigint key: ``seed + step * monotonic id``.

    Values are unique across the whole DataFrame without a shuffle or a
    single-task numbering pass; they are neither dense nor ordered.  An
    append offsets ``seed`` past the existing maximum.
    """
    return df.withColumn(
        name, (F.lit(seed) + F.lit(step) * F.monotonically_increasing_id()).cast("long")
    )
