"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES_PER_BIN = 65_536


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int], per_bin: int = VALUES_PER_BIN) -> DataFrame:
    """(``group``, ``percent``, ``value``): the least value that at least so many percent of a group's values don't exceed.

    ``value`` is a whole number; NULL values are left out, a NULL group is a group.  Values are counted in
    bins first.  Only the bin in which a percentile lies is then counted value by
    value, so no task gets more than the bins of a group or the values of a bin.
    """
    binned = df.where(F.col(value).isNotNull()).select(
        F.col(group).alias("_group"), F.col(value).alias("_value"), F.floor(F.col(value) / per_bin).alias("_bin")
    )
    up_to = Window.partitionBy("_group").orderBy("_bin")
    bins = binned.groupBy("_group", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    bins = bins.withColumn("_upto", F.sum("_n").over(up_to)).withColumn("_all", F.sum("_n").over(Window.partitionBy("_group")))
    wanted = bins.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    need = F.col("percent") * F.col("_all")
    before = F.col("_upto") - F.col("_n")
    # One bin for each group and percentile.
    hit = wanted.where((F.col("_upto") * 100 >= need) & (before * 100 < need)).select("_group", "_bin", "percent", "_all", before.alias("_before"))
    counts = binned.groupBy("_group", "_bin", "_value").agg(F.count(F.lit(1)).alias("_n"))
    same = counts["_group"].eqNullSafe(hit["_group"]) & (counts["_bin"] == hit["_bin"])
    inside = counts.join(hit, same).select(counts["_group"], "percent", "_value", "_n", "_before", "_all")
    running = F.sum("_n").over(Window.partitionBy("_group", "percent").orderBy("_value")) + F.col("_before")
    reached = inside.withColumn("_upto", running).where(F.col("_upto") * 100 >= F.col("percent") * F.col("_all"))
    return reached.groupBy(F.col("_group").alias(group), "percent").agg(F.min("_value").alias(value))
