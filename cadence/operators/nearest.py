"""Nearest-value matching within a key, without forming pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_nearest(asked: DataFrame, offered: DataFrame, keys: Sequence[str], value: str, pick: str) -> DataFrame:
    """Add to each distinct (``keys``, ``value``) of ``asked`` the ``pick`` of ``offered`` with the nearest ``value``.

    Of equally near offers the least ``pick`` counts, as it does for a NULL value or
    if all offers of the key have NULL values.  Keys without offers are absent; NULL keys match nothing.
    Both sides are laid out in the order of their values, and each asked value sees the
    last offer before it and the first one after it, so many offers for one key cost no more than sorting them.
    """
    asked = asked.select(*keys, value).distinct()
    named = offered.select(*keys, F.col(value).alias("_at"), F.col(pick).alias("_pick")).groupBy(*keys, "_at").agg(F.min("_pick").alias("_pick"))
    hit = F.struct(F.col("_at").alias("at"), F.col("_pick").alias("pick"))
    offers = named.where(F.col("_at").isNotNull()).select(*keys, F.col("_at").alias("_v"), hit.alias("_hit"))
    line = asked.select(*keys, F.col(value).alias("_v"), F.lit(None).cast(offers.schema["_hit"].dataType).alias("_hit")).unionByName(offers)
    part = Window.partitionBy(*keys)
    near = [F.last("_hit", ignorenulls=True).over(part.orderBy(order)) for order in (F.col("_v").asc(), F.col("_v").desc())]
    sides = line.select("*", near[0].alias("_low"), near[1].alias("_high")).where("_hit IS NULL AND _v IS NOT NULL")
    distance = [F.when(F.col(c).isNotNull(), F.struct(F.abs(F.col("_v") - F.col(c)["at"]), F.col(c)["pick"].alias("pick"))) for c in ("_low", "_high")]
    found = sides.select(*keys, F.col("_v").alias(value), F.least(*distance)["pick"].alias("_found"))
    least = named.groupBy(*keys).agg(F.min("_pick").alias("_least"))
    answered = asked.join(least, list(keys)).join(found, [*keys, value], "left")
    return answered.select(*keys, value, F.coalesce("_found", "_least").alias(pick))
