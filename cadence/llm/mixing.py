"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule over training time t from 0 to 1.  The
integral of a schedule is the source's share of all words.  Reading a source
in a fixed shuffled order, a document is due when the source's cumulative
demand reaches the words that lie before it, so the inverse of the demand
curve gives its training position.  Documents are then range-sorted by it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
# How much a source's weight rises (or falls) from its mean to the end of training.
TILTS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
ROWS_PER_RANGE = 10_000


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pick(values: tuple, rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), ((rank - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, tilts: tuple = TILTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes from each source, from rows (``source``, ``source_size``).

    Sources in code-point order (null last) take the weights in turn and
    share the words of all sources in proportion.  A source gives at most
    ``max_repeats`` times its size; what it cannot give the others share by
    weight.  With sources ordered by size per weight, those up to the last
    one whose limit lies below the common level are the limited ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("_rank", F.row_number().over(by_name))
    ranked = ranked.withColumn("weight", _pick(weights, F.col("_rank"))).withColumn("tilt", _pick(tilts, F.col("_rank")))
    ranked = ranked.withColumn("_limit", F.col("source_size") * max_repeats).withColumn("_level", F.col("_limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # The level if all sources before this one were limited; the first that stays below its limit sets it.
    ranked = ranked.withColumn("_offer", left / open_weight)
    level = F.min(F.when(F.col("_offer") <= F.col("_level"), F.struct("_level", "_offer"))).over(everything)
    target = F.least(F.col("_limit").cast("double"), F.coalesce(level["_offer"] * F.col("weight"), F.col("_limit").cast("double")))
    return ranked.select("source", "source_size", target.alias("target"), "tilt")


def training_time(words_before: Column, target: Column, tilt: Column) -> Column:
    """When a source with the weight 1 + tilt * (2t - 1) has used ``words_before`` of its target.

    The demand up to t is target * (t + tilt * (t^2 - t)); this is its inverse.
    """
    share = words_before / target
    return 2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share))


def mix_plan(
    docs: DataFrame,
    seed: int = 0,
    weights: tuple = WEIGHTS,
    tilts: tuple = TILTS,
    max_repeats: int = MAX_REPEATS,
    keep: list[str] | None = None,
) -> DataFrame:
    """What the mix takes of each document.

    Needs columns ``doc_id``, ``text`` and ``source``.  Returns ``doc`` (the input
    row, or its columns ``keep``, in a struct, so no column name can clash),
    ``size`` (words), ``source_size``, ``target``, ``tilt``, ``taken`` (words in all
    copies) and ``starts``: for each copy, the words of its source that come
    before it in training.

    Documents are taken whole, in a shuffled order, as often as the target
    holds the source.  What is then left is filled in the same order, leaving
    out the first document that doesn't fit; the last gap takes the document
    of its range whose size is nearest, if that is nearer than leaving it.
    So a source misses its target by half a document at most.  Null texts
    have no words; null sources form one source; repeated rows are documents
    of their own; very long texts count in full; an empty table gives an
    empty plan.

    Running totals of a source are kept in hash ranges of about 10,000 rows
    of the table, so a source with most of the rows is spread over many tasks.
    """
    bits = max(0, math.ceil(math.log2(max(docs.count(), 1) / ROWS_PER_RANGE)))
    rows = docs.select(
        F.struct(*(keep or ["*"])).alias("doc"),
        word_count(F.col("text")).alias("size"),
        F.col("source").alias("source"),
        # Never null, so one shuffle serves both the join and the running totals.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("_order"),
    ).withColumn("_range", F.shiftrightunsigned("_order", 63 - bits))
    ranges = rows.groupBy("_key", "source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, tilts, max_repeats)
    targets = targets.withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    before_range = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("_key", "_range", "_words", F.coalesce(F.sum("_words").over(before_range), F.lit(0)).alias("_shift"))
    shifts = shifts.join(targets, "_key").withColumn("_passes", F.floor(F.try_divide("target", "source_size")))
    shifts = shifts.withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
    in_range = Window.partitionBy("_key", "_range")
    so_far = in_range.orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(shifts, ["_key", "_range"]).withColumn("_end", F.sum("size").over(so_far) + F.col("_shift"))
    fits = F.col("_end") <= F.col("_rest")
    placed = placed.withColumn("_filled", F.greatest("_shift", F.max(F.when(fits, F.col("_end"))).over(in_range)))
    placed = placed.withColumn("_gap", F.when(F.col("_rest") < F.col("_shift") + F.col("_words"), F.col("_rest") - F.col("_filled")))
    # Words after the document that no longer fits; the gap goes on with those.
    after = F.col("_end") - F.min(F.when(~fits, F.col("_end"))).over(in_range)
    placed = placed.withColumn("_after", F.when(after > 0, after))
    fits_after = F.coalesce(F.col("_after") <= F.col("_gap"), F.lit(False))
    placed = placed.withColumn("_more", F.coalesce(F.max(F.when(fits_after, F.col("_after"))).over(in_range), F.lit(0)))
    left = F.col("_gap") - F.col("_more")
    placed = placed.withColumn("_miss", F.when(~fits & ~fits_after & (F.col("size") > 0), F.abs(F.col("size") - left)))
    placed = placed.withColumn("_last", F.min(F.when(F.col("_miss") < left, F.struct("_miss", "_end"))).over(in_range)["_end"])
    before = F.col("_end") - F.col("size")
    last_pass = F.col("_passes") * F.col("source_size")
    # One start for each full pass, and one if the document is part of the rest.
    starts = F.array(
        *[F.when(F.col("_passes") > e, before + e * F.col("source_size")) for e in range(max_repeats)],
        F.when(fits & (F.col("_passes") < max_repeats), before + last_pass)
        .when(fits_after, F.col("_filled") + F.col("_after") - F.col("size") + last_pass)
        .when(F.col("_miss").isNotNull() & (F.col("_end") == F.col("_last")), F.col("_filled") + F.col("_more") + last_pass),
    )
    starts = F.when(F.col("size") > 0, F.array_compact(starts)).otherwise(F.array().cast("array<bigint>"))
    return placed.withColumn("starts", starts).select(
        "doc", "size", "source_size", "target", "tilt", "starts", (F.size("starts") * F.col("size")).alias("taken")
    )


def mixed(docs: DataFrame, seed: int = 0, **schedule) -> DataFrame:
    """The training corpus: the input rows as often as the mix takes them, in training order.

    Columns are those of the input.  A document taken three times appears
    three times, each whole and at its own position; one that is not taken,
    or has no words, does not appear.
    """
    copies = mix_plan(docs, seed, **schedule).select("doc", "target", "tilt", F.posexplode("starts").alias("repeat", "start"))
    return copies.orderBy(training_time(F.col("start"), F.col("target"), F.col("tilt")), "doc.doc_id", "repeat").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns]
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, in order of their first training position."""
    plan = mix_plan(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    position = training_time(F.get("starts", F.lit(0)), F.col("target"), F.col("tilt"))
    return plan.select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", "taken", position.alias("position")
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
