"""Rows that repeat another row in every column, found without moving the others.

A row whose hash no other row has can't be a repetition.  So only the hashes of
all rows are grouped; the rows themselves are compared where a hash occurs
again.  This is exact: rows that share a hash by chance are compared and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpoint_root

# Repeated hashes that are sent to every task; with more of them, all rows are compared.
MOST_HASHES = 4_000_000


def split_repeats(rows: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """(rows that surely occur once, rows that may repeat one another); the first is None where all may."""
    checkpoint_root(rows.sparkSession)
    keyed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    again = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash").checkpoint()
    if again.count() > MOST_HASHES:
        return None, rows
    again = F.broadcast(again)
    return keyed.join(again, "_hash", "left_anti").drop("_hash"), keyed.join(again, "_hash", "left_semi").drop("_hash")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row for each distinct row; NULL equals NULL."""
    single, repeated = split_repeats(rows)
    return repeated.distinct() if single is None else single.unionByName(repeated.distinct())
