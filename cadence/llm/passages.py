"""Remove passages that another document already holds.

A passage is a window of consecutive words.  Repeats are found level by
level, from a quarter of its length to half of it to all of it: only where a
short window is repeated is one of twice its length looked at, so few of the
corpus's windows are ever compared in full.  Of the short windows within each
passage only the one with the least hash is compared.  It is the same one
wherever the passage occurs, so no repeat is missed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import MIX, WordHashes, scramble, text_batches
from cadence.session import checkpoint_root, scratch_path, ship_package
from cadence.sources.tables import read_table

SECOND = np.uint64(0xA0761D6478BD642F)
# Passages that make up more than one in this many of all rows are joined by broadcast: there can't be more of them.
FREQUENT = 1000


def half(length: int) -> int:
    return (length + 1) // 2


def doubled_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` words, made from the hashes of its two halves."""
    if length == 1:
        return words
    halves = doubled_hashes(words, half(length))
    n = max(0, len(words) - length + 1)
    apart = length - half(length)
    return scramble(halves[:n] * MIX + halves[apart : apart + n])


def least_inside(hashes: np.ndarray, run: int) -> np.ndarray:
    """Least value of each ``run`` consecutive hashes; none if there are fewer."""
    if len(hashes) < run:
        return np.zeros(0, np.uint64)
    width = 1
    while width * 2 <= run:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    rest = run - width
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:])


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that begins at one of ``starts``."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _digests(docs: DataFrame, short: int, length: int) -> DataFrame:
    """(``doc_id``, ``n_words``, ``sha256`` of all words, ``seeds``: least short window of each passage)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in text_batches(batches):
            split = [(t or b"").split() for t in texts]
            seeds = [
                np.unique(least_inside(doubled_hashes(hashes.of(w), short), length - short + 1))
                if len(w) >= length
                else np.zeros(0, np.uint64)
                for w in split
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(w) for w in split], pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(w)).digest() for w in split], pa.binary()),
                    _lists(seeds),
                ],
                ["doc_id", "n_words", "sha256", "seeds"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, n_words long, sha256 binary, seeds array<long>")


def _alive(words: np.ndarray, repeated: list, short: int, length: int) -> np.ndarray:
    """Which passages have a least short window that is ``repeated``."""
    least = least_inside(doubled_hashes(words, short), length - short + 1)
    return np.isin(least, np.array(repeated, np.int64).view(np.uint64))


def _longer_seeds(texts: DataFrame, short: int, longer: int, length: int) -> DataFrame:
    """(``doc_id``, ``seeds``): least ``longer`` window of each passage whose least ``short`` one is ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in text_batches(batches):
            seeds = []
            for text, repeated in zip(texts, part.column("repeated").to_pylist()):
                words = hashes.of((text or b"").split())
                least = least_inside(doubled_hashes(words, longer), length - longer + 1)
                seeds.append(np.unique(least[_alive(words, repeated, short, length)]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(seeds)], ["doc_id", "seeds"])

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "repeated").mapInArrow(run, f"doc_id {doc_id}, seeds array<long>")


def _passages(texts: DataFrame, short: int, length: int) -> DataFrame:
    """(``doc_id``, ``start``, ``h1``, ``h2``): passages whose least ``short`` window is ``repeated``.

    Two hashes, together 96 bits, stand for the passage's words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in text_batches(batches, rows=64):
            ids, starts, first, second = [], [], [], []
            for row, (text, repeated) in enumerate(zip(texts, part.column("repeated").to_pylist())):
                words = hashes.of((text or b"").split())
                held = np.flatnonzero(_alive(words, repeated, short, length))
                ids.append(np.full(len(held), row))
                starts.append(held)
                first.append(doubled_hashes(words, length)[held])
                second.append(doubled_hashes(scramble(words ^ SECOND), length)[held] >> np.uint64(33))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(np.concatenate(ids))),
                    pa.array(np.concatenate(starts).astype(np.int32)),
                    pa.array(np.concatenate(first).view(np.int64)),
                    pa.array(np.concatenate(second).astype(np.int32)),
                ],
                ["doc_id", "start", "h1", "h2"],
            )

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "repeated").mapInArrow(run, f"doc_id {doc_id}, start int, h1 long, h2 int")


def _without(texts: DataFrame, length: int) -> DataFrame:
    """(``doc_id``, ``n_removed``, ``kept``, ``kept_sha256``): texts without the passages that begin at ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, rows=64):
            removed, kept = [], []
            for text, starts in zip(texts, part.column("starts").to_pylist()):
                words = (text or b"").split()
                gone = covered(np.array(starts, np.int64), length, len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array([hashlib.sha256(k).digest() for k in kept], pa.binary()),
                ],
                ["doc_id", "n_removed", "kept", "kept_sha256"],
            )

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "starts").mapInArrow(
        run, f"doc_id {doc_id}, n_removed long, kept string, kept_sha256 binary"
    )


def _bucketed(texts: DataFrame) -> DataFrame:
    """The rows as written files, bucketed by document: joins on ``doc_id`` then leave the texts where they lie."""
    spark = texts.sparkSession
    name = f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.write.bucketBy(buckets, "doc_id").option("path", scratch_path(spark, "texts")).saveAsTable(name)
    table = spark.table(name)
    # The table only carried the bucketing to the reader; its files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """Keys that several documents hold, with the first of these (``lo``) and the number of rows."""
    groups = rows.groupBy(*key).agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count(F.lit(1)).alias("n"))
    return groups.where("lo < hi").drop("hi")


def _held_before(windows: DataFrame) -> DataFrame:
    """(``doc_id``, ``start``) of passages that an earlier document holds too."""
    key = ["h1", "h2"]
    shared = _shared(windows, *key).checkpoint()
    frequent = F.col("n") > windows.count() / FREQUENT
    few = F.broadcast(shared.where(frequent).drop("n"))
    rest = windows.join(few, key, "left_anti").join(shared.where(~frequent).drop("n"), key)
    return windows.join(few, key).unionByName(rest).where("lo < doc_id").select("doc_id", "start")


def _repeated_seeds(lists: DataFrame) -> DataFrame:
    """(``doc_id``, ``repeated``): the seeds of each document that another one has too, if there are any."""
    seeds = lists.select("doc_id", F.explode("seeds").alias("seed"))
    return seeds.join(_shared(seeds, "seed").select("seed"), "seed").groupBy("doc_id").agg(F.collect_list("seed").alias("repeated"))


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut words that lie in a window of ``length`` words which an earlier document also holds.

    Needs ``doc_id`` and ``text``; other columns are left out.  Returns ``doc_id``,
    ``n_words``, ``n_removed``, ``sha256`` (hex, of the words that stay, joined by one
    blank) and ``kept``: those words where something but not all was removed, else
    null.  Windows are judged on the input, not on what is left.

    A null text has no words.  Equal rows are one document; otherwise ids must
    not repeat.  A row without an id has no place in the order of documents: it
    loses nothing and takes nothing from others.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    middle = half(length)
    short = half(middle)
    docs = docs.select("doc_id", "text")
    scanned = _digests(docs, short, length).checkpoint()

    # Of documents with equal words, the first keeps them and the others lose all.
    digests = scanned.select("doc_id", "n_words", "sha256").distinct()
    owners = digests.groupBy("sha256").agg(F.min("doc_id").alias("owner"))
    digests = digests.join(owners, "sha256").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("owner"), F.lit(False)))
    digests = digests.drop("owner").checkpoint()

    firsts = digests.where(F.col("n_words") >= length).where("NOT copy AND doc_id IS NOT NULL").select("doc_id")
    found = _repeated_seeds(scanned.where(F.size("seeds") > 0).select("doc_id", "seeds").join(firsts, "doc_id"))
    # The only shuffle of texts: what follows joins them where they lie.
    texts = _bucketed(docs.join(found, "doc_id").dropDuplicates(["doc_id"]))
    found = _repeated_seeds(_longer_seeds(texts, short, middle, length).checkpoint())
    texts = texts.drop("repeated")
    windows = _passages(texts.join(found, "doc_id"), middle, length).checkpoint()
    starts = _held_before(windows).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    cut = _without(texts.join(starts, "doc_id"), length)

    gone = F.col("copy") & (F.col("n_words") >= length)
    return digests.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, F.sha2(F.lit(b""), 256)).otherwise(F.lower(F.hex(F.coalesce("kept_sha256", "sha256")))).alias("sha256"),
        F.when(~gone, F.col("kept")).alias("kept"),
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps once passages of fifty words or more are left to the first that holds them."""
    cut = repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))
