"""Whitening of embeddings from exact integer cross-products.

Every vector entry is rounded down to a multiple of 1/64 and kept as an
integer.  Tasks cut each dimension's integers into bit planes, pack a plane's
bits of many rows into machine words, and count the common bits of any two
planes: weighted by the planes' powers of two, these counts add up to the
cross-products of the dimensions without rounding, whatever the order or
number of tasks.  Centring happens on these integers too, so that only the
eigenvectors of the finished covariance are computed in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import ship_package
from cadence.sources.tables import read_table

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Larger entries count as this, so that differences of two integers fit a machine word.
LARGEST = 2.0**61
# Counts are added up in groups of 16 powers of two, which leaves room for 2^40 rows.
GROUP = 16


@dataclass
class Whitening:
    """A fitted transform: integers of a vector minus ``low`` and ``sums`` / ``n``, times ``projection``."""

    n: int
    low: list[int]
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float
    largest_deviation: int


def lengths(vectors: pa.Array) -> np.ndarray:
    """Entries of each vector, 0 for null."""
    return pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def integers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and integer entries of the vectors of this length without null or non-finite entries."""
    sizes = lengths(vectors)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.flatnonzero(sizes == length)
    found = entries[(np.cumsum(sizes) - sizes)[rows, None] + np.arange(length)]
    finite = np.isfinite(found).all(axis=1)
    steps = np.clip(np.floor(STEPS * found[finite]), -LARGEST, LARGEST)
    return rows[finite], steps.astype(np.int64) + OFFSET


def cross_products(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Exact sums of the products of any two columns, from common bits of their bit planes.

    ``values`` holds non-negative integers, ``bits`` each column's number of
    bits.  The result has the sum of columns a <= b at [:, a, b], in parts that count
    for 2^0, 2^16, 2^32 and so on.
    """
    column = np.repeat(np.arange(len(bits)), bits)
    power = np.concatenate([np.arange(b) for b in bits])
    words = np.zeros((len(column), -(-len(values) // 64) * 8), np.uint8)
    for plane, (c, p) in enumerate(zip(column, power)):
        packed = np.packbits((values[:, c] >> p & 1).astype(bool))
        words[plane, : len(packed)] = packed
    words = words.view(np.uint64)
    used, first = np.unique(column, return_index=True)
    start = dict(zip(used, first))
    total = np.zeros((2 * int(bits.max()) // GROUP + 1, len(bits), len(bits)), np.int64)
    for plane, (c, p) in enumerate(zip(column, power)):
        begin = start[c]
        common = np.bitwise_count(words[begin:] & words[plane]).sum(axis=1, dtype=np.int64)
        weight = power[begin:] + p
        others = used >= c
        for part in np.unique(weight // GROUP):
            counts = np.where(weight // GROUP == part, common << weight % GROUP, 0)
            total[part, c, used[others]] += np.add.reduceat(counts, first[others] - begin)
    return total


def _ranges(vectors: DataFrame) -> DataFrame:
    """(``length``, ``dimension``, ``n``, ``low``, ``high``): range of the integers in each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            for length in np.unique(lengths(column)):
                found = integers(column, length)[1]
                if length and len(found):
                    each = [np.full(length, length), np.arange(length), np.full(length, len(found))]
                    arrays = [*each, found.min(axis=0), found.max(axis=0)]
                    names = ["length", "dimension", "n", "low", "high"]
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], names)

    found = vectors.mapInArrow(run, "length long, dimension long, n long, low long, high long")
    return found.groupBy("length", "dimension").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _scatter(vectors: DataFrame, low: np.ndarray, bits: np.ndarray) -> DataFrame:
    """(``a``, ``b``, ``part``, ``total``): cross-products of all vectors' entries above ``low``.

    A last dimension of ones gives the sums of the others and the row count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            found = integers(batch.column("embedding"), len(low))[1]
            if len(found):
                total = total + cross_products(np.column_stack([found - low, np.ones(len(found), np.int64)]), bits)
        if np.any(total):
            part, a, b = np.nonzero(total)
            arrays = [a, b, part, total[part, a, b]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], ["a", "b", "part", "total"])

    found = vectors.mapInArrow(run, "a long, b long, part long, total long")
    return found.groupBy("a", "b", "part").agg(F.sum("total").alias("total"))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors of the column ``embedding``; None if there is none to fit on.

    Vectors that are null or hold null or non-finite entries are left out.
    If lengths differ, the most frequent one counts (of equally frequent
    ones the greatest) and other vectors are left out as well.  Only figures for
    each pair of dimensions reach the driver.  Components without any variance are not kept.
    """
    vectors = vectors.select("embedding")
    ship_package(vectors.sparkSession)
    ranges = _ranges(vectors).orderBy(F.desc("n"), F.desc("length"), "dimension").collect()
    if not ranges:
        return None
    ranges = [r for r in ranges if r.length == ranges[0].length]
    low = np.array([r.low for r in ranges], np.int64)
    spans = [r.high - r.low for r in ranges]
    bits = np.array([s.bit_length() for s in spans] + [1])
    products = np.zeros((len(bits), len(bits)), object)
    for column in _scatter(vectors, low, bits).toArrow().to_batches():
        for a, b, part, total in zip(*[c.to_pylist() for c in column.columns]):
            products[a, b] += total << GROUP * part
    products = np.triu(products) + np.triu(products, 1).T
    n, sums = products[-1, -1], products[:-1, -1]
    # n^2 times the covariance, still in integers; each entry is rounded once, by the division.
    centred = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / n**2).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    kept = values > max(values[0], 0) * len(low) * np.finfo(float).eps
    values, axes = values[kept], axes[:, kept]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)
    projection = axes / np.sqrt(values)
    error = projection.T @ covariance @ projection - np.eye(len(values))
    trace = float(np.trace(covariance))
    return Whitening(
        n=n,
        low=low.tolist(),
        sums=sums.tolist(),
        projection=projection,
        explained=[float(v / trace) for v in values],
        identity_error=float(np.abs(error).max(initial=0)),
        largest_deviation=sum((n * s) ** 2 for s in spans),
    )


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(``vec_id``, ``deviation``, ``whitened``): each usable vector in uncorrelated components of variance 1.

    ``deviation`` is the exact squared distance of the integers from their
    mean, times n squared; null where it has over 38 digits.  Null ids and
    repeated rows are kept, other columns ignored.  Vectors that ``fit``
    leaves out have no row; without a model there are no rows.
    """
    vectors = vectors.select("vec_id", "embedding")
    ship_package(vectors.sparkSession)
    vec_id = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.int64 if model.largest_deviation < 2**63 else object
        low, sums = np.array(model.low, np.int64), np.array(model.sums, exact)
        for batch in batches:
            rows, found = integers(batch.column("embedding"), len(low))
            if not len(rows):
                continue
            apart = (found - low).astype(exact) * model.n - sums
            deviation = (apart * apart).sum(axis=1)
            digits = [Decimal(d) if d < 10**38 else None for d in deviation.tolist()]
            projected = (apart / model.n).astype(np.float64) @ model.projection
            ends = np.arange(len(rows) + 1, dtype=np.int32) * projected.shape[1]
            arrays = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(digits, pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(projected.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "deviation", "whitened"])

    usable = vectors if model else vectors.where("false")
    return usable.mapInArrow(run, f"vec_id {vec_id}, deviation decimal(38,0), whitened array<double>")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding, one row each, with the share of variance that each explains."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit(vectors)
    explained = F.lit(model.explained if model else []).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
