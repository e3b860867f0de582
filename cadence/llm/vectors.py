"""Near-duplicate vectors by lattice hashing.

Several random projections map a unit vector to eight dimensions each.  The
nearest points of the E8 lattice, the densest packing there, name the cells
that the vector is put in: its own and the nearest neighbouring ones, so
that two close vectors on either side of a border still meet.  Vectors that
meet in any cell of any table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import MIX, scramble
from cadence.operators.graph import star_components
from cadence.session import checkpoint_root, ship_package
from cadence.sources.tables import read_table

# Vectors of one cell that are compared at a time; larger cells are cut into blocks.
BLOCK = 1_000
# Up to this size, many cells are searched for links at once.
SMALL = 64
# What vectors share that are compared: label and length, the cell, and two of its blocks.
GROUP = ["kind", "cell", "low", "high"]


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row of eight numbers, doubled to be whole.

    E8 is D8 (whole numbers with an even sum) together with D8 shifted by one
    half in every coordinate, so the nearer of the two candidates is it.
    """

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        rounded = np.rint(x)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        # Round the coordinate with the largest error the other way.
        worst = np.abs(x[odd] - rounded[odd]).argmax(axis=1)
        rounded[odd, worst] += np.where(x[odd, worst] >= rounded[odd, worst], 1, -1)
        return rounded

    whole, half = nearest_d8(points), nearest_d8(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.rint(2 * np.where(nearer[:, None], whole, half)).astype(np.int64)


def e8_neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, doubled: the directions of the neighbouring cells."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-2, 2) for b in (-2, 2)]
    whole = np.zeros((len(pairs), 8), np.int64)
    for row, (i, j, a, b) in enumerate(pairs):
        whole[row, [i, j]] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.vstack([whole, signs[signs.prod(axis=1) == 1]])


@dataclass(frozen=True)
class Lattice:
    """Parameters of the hash.

    A cell is named by ``points`` lattice points of independent projections;
    more of them make cells finer, for larger tables.  ``unit`` is the distance of
    unit vectors that spans one lattice unit.
    """

    tables: int = 5
    points: int = 2
    probes: int = 4
    unit: float = 0.55
    seed: int = 7

    def cells(self, units: np.ndarray) -> np.ndarray:
        """Cells of each unit vector: ``tables * (1 + probes)`` numbers a row."""
        neighbours, columns = e8_neighbours(), []
        rng = np.random.default_rng(self.seed)
        for table in range(self.tables):
            own, gains = [], []
            for _ in range(self.points):
                projected = units @ rng.standard_normal((units.shape[1], 8)) / np.sqrt(8) / self.unit
                own.append(nearest_e8(projected))
                # The more the rest points to a neighbour, the nearer is that neighbour.
                gains.append((projected - own[-1] / 2) @ neighbours.T)
            order = np.argpartition(-np.hstack(gains), self.probes - 1, axis=1)[:, : self.probes]
            columns.append(self._name(table, own))
            for probe in order.T:
                step = neighbours[probe % len(neighbours)]
                moved = [o + step * (probe // len(neighbours) == i)[:, None] for i, o in enumerate(own)]
                columns.append(self._name(table, moved))
        return np.stack(columns, axis=1)

    @staticmethod
    def _name(table: int, points: list[np.ndarray]) -> np.ndarray:
        code = np.full(len(points[0]), table, np.uint64)
        for number in np.hstack(points).T:
            code = scramble(code * MIX + number.astype(np.uint64))
        return code.view(np.int64)


def unit_rows(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Equal-length lists as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _put_in_cells(vectors: DataFrame, lattice: Lattice) -> DataFrame:
    """(``id``, ``h1``, ``kind``, ``cells``) of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):  # lists of one length make a matrix
                part = batch.filter(pa.array(sizes == size))
                cells = lattice.cells(unit_rows(_matrix(part.column("embedding"))))
                offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                columns = [part.column("id"), part.column("h1"), part.column("kind")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(offsets, cells.ravel())], ["id", "h1", "kind", "cells"]
                )

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "h1", "kind", "size", "embedding").mapInArrow(
        run, f"id {id_type}, h1 long, kind long, cells array<long>"
    )


def compare_block(units: np.ndarray, first: np.ndarray, second: np.ndarray, copies: np.ndarray, owners: np.ndarray, lower: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of vectors that meet in one cell, between rows ``first`` and rows ``second``.

    Returns how many others each row links to, and the least row that it is
    connected to here.  Row ``owners[i]`` is also in the lower cell ``lower[i]``;
    pairs that meet there already are counted there.
    """
    linked = units @ units.T >= threshold
    linked &= (first[:, None] & second[None, :]) | (second[:, None] & first[None, :])
    np.fill_diagonal(linked, False)
    codes, place, counts = np.unique(lower, return_inverse=True, return_counts=True)
    held = np.zeros((len(units), len(codes)), np.float32)
    held[owners, place] = 1
    held = held[:, counts > 1]
    new = linked & (held @ held.T == 0)
    least = np.arange(len(units))
    while True:
        around = np.minimum(least, np.where(linked, least[None, :], len(units)).min(axis=1))
        if (around == least).all():
            return new @ copies, least
        least = around


def _groups_with_links(units: np.ndarray, starts: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which runs of rows may hold a link; runs of one size are compared in one go."""
    found = sizes > SMALL
    for size in np.unique(sizes[(sizes > 1) & ~found]):
        runs = np.flatnonzero(sizes == size)
        rows = units[starts[runs][:, None] + np.arange(size)]
        cosines = rows @ rows.transpose(0, 2, 1)
        cosines[:, np.arange(size), np.arange(size)] = -1
        found[runs] = cosines.max(axis=(1, 2)) >= threshold - 1e-9
    return found


def _compare(table: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal ``kind``, ``cell``, ``low`` and ``high``."""
    keys = np.stack([table.column(c).to_numpy() for c in GROUP], axis=1)
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    ends = np.append(starts[1:], len(keys))
    ids, h1 = table.column("id").combine_chunks(), table.column("h1").combine_chunks()
    embeddings, lower = table.column("embedding").combine_chunks(), table.column("lower").combine_chunks()
    block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
    widths = np.diff(lower.offsets.to_numpy())
    codes, bounds = lower.flatten().to_numpy(), np.append(0, np.cumsum(widths))
    lengths = np.diff(embeddings.offsets.to_numpy())
    for length in np.unique(lengths[starts]):  # vectors of one run are equally long
        runs = lengths[starts] == length
        rows = np.flatnonzero(lengths == length)
        units = unit_rows(_matrix(embeddings.take(pa.array(rows))))
        own_starts = np.searchsorted(rows, starts[runs])
        for start, end, at in np.stack([starts[runs], ends[runs], own_starts], axis=1)[
            _groups_with_links(units, own_starts, (ends - starts)[runs], threshold)
        ]:
            _, _, low, high = keys[start]
            links, least = compare_block(
                units[at : at + end - start], block[start:end] == low, block[start:end] == high, copies[start:end],
                np.repeat(np.arange(end - start), widths[start:end]), codes[bounds[start] : bounds[end]], threshold,
            )
            kept = np.flatnonzero((links > 0) | (least < np.arange(len(least))))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(start + kept)), h1.take(pa.array(start + kept)), pa.array(links[kept].astype(np.int64)), ids.take(pa.array(start + least[kept]))],
                ["id", "h1", "links", "least"],
            )


def _links(vectors: DataFrame, lattice: Lattice, threshold: float) -> DataFrame:
    """(``id``, ``h1``, ``links``, ``least``) for each vector and cell in which it links to another."""
    held = _put_in_cells(vectors, lattice).checkpoint()
    cells = held.select("id", "h1", "kind", F.explode("cells").alias("cell"))
    # Most cells hold one vector; they drop out before any vector is moved.
    met = cells.groupBy("kind", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = cells.join(met, ["kind", "cell"]).groupBy("id", "h1", "kind").agg(F.collect_list(F.struct("cell", "n")).alias("met"))
    rows = met.join(vectors.select("id", "h1", "embedding", "copies"), ["id", "h1"])
    rows = rows.withColumn("here", F.explode("met")).withColumn("cell", F.col("here.cell"))
    lower = F.transform(F.filter("met", lambda m: m["cell"] < F.col("cell")), lambda m: m["cell"])
    blocks = F.ceil(F.col("here.n") / BLOCK)
    rows = rows.withColumn("lower", lower).withColumn("block", F.pmod(F.xxhash64("id", "h1"), blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    rows = rows.select("id", "h1", *GROUP, "block", "copies", "lower", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last run of a batch may go on in the next one.
            keys = np.stack([batch.column(c).to_numpy() for c in GROUP], axis=1)
            last = int(np.append(-1, np.flatnonzero((keys != keys[-1]).any(axis=1)))[-1]) + 1
            over = waiting and any(waiting[-1].column(c)[0] != batch.column(c)[0] for c in GROUP)
            if last or over:
                yield from _compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]), threshold)
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from _compare(pa.Table.from_batches(waiting), threshold)

    id_type = vectors.schema["id"].dataType.simpleString()
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(
        compare, f"id {id_type}, h1 long, links long, least {id_type}"
    )


def duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, lattice: Lattice = Lattice()) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group them.

    Needs ``vec_id``, ``embedding`` (list of numbers) and ``label``; other columns are left out.
    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (least ``vec_id`` reachable by links) and ``kept`` (it is the least itself).  Vectors that
    are null, empty, zero, or hold null or non-finite numbers link with nothing,
    as do rows without a label or ``vec_id``, and vectors of different lengths.
    Equal vectors are compared as one and counted as many.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    numbers = F.col("embedding")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(
        "vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64(F.lit(1), "embedding").alias("h1"), F.xxhash64(F.lit(2), "embedding").alias("h2"),
    )
    equal = ["label", "h1", "h2"]
    classes = rows.where("usable").groupBy(*equal).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    owners = (
        rows.where("usable").dropDuplicates(["vec_id", *equal]).withColumnRenamed("vec_id", "id").join(classes, [*equal, "id"])
        .select("id", "h1", "copies", "embedding", F.size("embedding").alias("size"), F.xxhash64("label", F.size("embedding")).alias("kind"))
    )
    links = _links(owners, lattice, threshold).checkpoint()
    counts = links.groupBy("id", "h1").agg(F.sum("links").alias("links"))
    groups = star_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = (
        classes.join(counts, ["id", "h1"], "left")
        .join(groups.withColumnRenamed("label", "component"), "id", "left")
        .select(
            *equal,
            F.lit(True).alias("usable"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(found, [*equal, "usable"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return duplicate_vectors(read_table(spark, data_dir, "embeddings"))
