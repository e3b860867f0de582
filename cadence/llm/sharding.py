"""Reproducible shuffle of a corpus into shards by a keyed permutation.

Every row gets a global number, a Feistel network permutes the numbers, and
the permuted number names shard and slot.  Nothing is sorted by a random
key: anyone who knows the row count and the seed can compute where row
number r lies (``place``) and which row number lies in a slot (``row_at``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

ROUND_KEYS = (11, 23, 37, 53, 71, 89)
ROWS_PER_BIN = 100_000
WALKS = 64


def _network(number: Column, rows: int, seed: int, keys, step) -> Column:
    """Feistel network over ``left * right`` numbers, ``rows`` or slightly more.

    A number is split into two digits of base ``left`` and ``right``.  Each
    round adds a hash of one digit to the other and swaps them; an even count
    of rounds brings both back to their own base.
    """
    left = math.isqrt(rows - 1) + 1 if rows > 1 else 1
    right = -(-rows // left)
    digits = F.struct(
        _div(number, right).alias("l"),
        (number % F.lit(right).cast("long")).alias("r"),
        F.lit(left).cast("long").alias("m"),
        F.lit(right).cast("long").alias("n"),
    )
    return F.aggregate(
        F.array(*[F.lit(seed * 1000 + k).cast("long") for k in keys]),
        digits,
        step,
        lambda s: s.l * F.lit(right).cast("long") + s.r,
    )


def _permute(number: Column, rows: int, seed: int) -> Column:
    return _network(
        number,
        rows,
        seed,
        ROUND_KEYS,
        lambda s, k: F.struct(
            s.r.alias("l"),
            ((s.l + F.pmod(F.xxhash64(s.r, k), s.m)) % s.m).alias("r"),
            s.n.alias("m"),
            s.m.alias("n"),
        ),
    )


def _restore(number: Column, rows: int, seed: int) -> Column:
    """The inverse of ``_permute``: the same rounds, undone from the last."""
    return _network(
        number,
        rows,
        seed,
        reversed(ROUND_KEYS),
        lambda s, k: F.struct(
            F.pmod(s.r - F.pmod(F.xxhash64(s.l, k), s.n), s.n).alias("l"),
            s.l.alias("r"),
            s.n.alias("m"),
            s.m.alias("n"),
        ),
    )


def _div(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by).cast("long"))


def _walk(number: Column, rows: int, seed: int, step) -> Column:
    """Repeat ``step`` until the number is below ``rows``.

    The network covers at most one part in sqrt(rows) more numbers than there
    are rows, so 64 repetitions are certain to suffice up to 4,096 rows and
    fail with a chance below 2^-384 beyond; a failure stops the job.
    """
    last = F.aggregate(
        F.sequence(F.lit(2), F.lit(WALKS)),
        step(number, rows, seed),
        lambda x, _: F.when(x < rows, x).otherwise(step(x, rows, seed)),
    )
    return F.when(last < rows, last).otherwise(F.raise_error(F.lit("no place found below the row count")).cast("long"))


def place(row_number: Column, rows: int, seed: int = 0) -> Column:
    """Position of a row number (0 to ``rows`` - 1) in the shuffled order."""
    return _walk(row_number.cast("long"), rows, seed, _permute)


def row_at(position: Column, rows: int, seed: int = 0) -> Column:
    """Row number that lies at a position of the shuffled order."""
    return _walk(position.cast("long"), rows, seed, _restore)


def numbered(docs: DataFrame, order: list[str], rows: int) -> DataFrame:
    """Add ``row_number`` from 0 without gaps, the same on every run.

    Rows are ordered by a hash of the columns ``order`` and then by the
    columns.  Hash ranges of about 100,000 rows are numbered on their own and
    shifted by the rows before them, so no task sees more than one range
    (equal rows share a range).
    """
    bits = max(1, math.ceil(math.log2(rows / ROWS_PER_BIN))) if rows > ROWS_PER_BIN else 1
    hashed = docs.withColumn("_hash", F.xxhash64(*order)).withColumn(
        "_bin", F.shiftrightunsigned("_hash", 64 - bits)
    )
    before = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        hashed.groupBy("_bin")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_bin", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    within = Window.partitionBy("_bin").orderBy("_hash", *order)
    # One row for each range, so at most rows / 50,000 of them: small enough to send everywhere.
    return (
        hashed.join(F.broadcast(shifts), "_bin")
        .withColumn("row_number", F.row_number().over(within) - 1 + F.col("_shift"))
        .drop("_bin", "_hash", "_shift")
    )


def shard(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Deal documents into shards whose row counts differ by one at most.

    Input columns ``doc_id`` and ``text``; others are left out.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus an 8-byte length field), ``text_crc32``,
    ``row_number``, ``shard`` and ``slot`` (from 0 without gaps in each shard).
    A null text counts as empty, a null id as a value of its own; repeated
    rows each get a slot.  An empty table gives an empty result.
    """
    rows = docs.count()
    slim = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).cast("long").alias("text_crc32"),
    )
    position = place(F.col("row_number"), max(rows, 1), seed)
    return (
        numbered(slim, ["doc_id", "text_crc32", "size"], rows)
        .withColumn("_position", position)
        .withColumn("shard", (F.col("_position") % shards).cast("int"))
        .withColumn("slot", _div(F.col("_position"), shards))
        .drop("_position")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shuffled shards of equal row counts."""
    placed = shard(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
