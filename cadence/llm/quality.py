"""Reject junk documents: two fixed rules and an isolation forest on rule statistics.

The forest is grown on documents labelled as good.  Its random splits run
over the range that all labelled documents take, so a document unlike the
good ones ends in an empty corner after few splits: a short path.  The path
length below which a document is junk is set from the labels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.passages import covered
from cadence.llm.words import WordHashes, text_batches, window_hashes
from cadence.session import ship_package
from cadence.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = string.punctuation.encode()
CAPITALS = string.ascii_uppercase.encode()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["words", "word_length", "symbols", "dup_lines", "repeats", "capitals", "punctuation", "distinct"]

TRAINING_ROWS = 20_000
TREES = 200
SAMPLE = 256
DEPTH = 14
# Good documents that the threshold may reject, as a share of all labelled good ones.
LOST_SHARE = 0.005


def statistics(text: bytes | None, hashes: WordHashes) -> tuple[list[int], list[float]]:
    """The counts ``COUNTS`` and the shares ``FEATURES`` of a text; a null text is empty."""
    text = text or b""
    words = text.split()
    joined, n = b"".join(words), len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(hashes.of(words), 5)
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeats = int(covered(np.flatnonzero(times[place] > 1), 5, n).sum()) if len(windows) else 0
    chars = len(joined.decode())
    symbols, dups = len(joined) - len(joined.translate(None, SYMBOLS)), len(lines) - len(set(lines))
    share = lambda kind: (len(joined) - len(joined.translate(None, kind))) / max(chars, 1)
    features = [
        np.log1p(n), chars / max(n, 1), symbols / max(chars, 1), dups / max(len(lines), 1), repeats / max(n, 1),
        share(CAPITALS), share(PUNCTUATION), len(set(words)) / max(n, 1) ** 0.9,
    ]
    return [n, chars, symbols, dups, repeats], features


@dataclass
class Forest:
    """Flat trees: ``feature`` (-1 in leaves), ``split``, ``left`` child (the right one follows), ``path`` length."""

    roots: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    path: np.ndarray
    threshold: float = 0.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row."""
        total = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(DEPTH):
                feature = self.feature[node]
                right = rows[np.arange(len(rows)), feature] >= self.split[node]
                node = np.where(feature < 0, node, self.left[node] + right)
            total += self.path[node]
        return total / max(len(self.roots), 1)


def _rest_of_path(n: int) -> float:
    """Mean path length that ``n`` rows of an unsplit leaf would still have."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772) - 2 * (n - 1) / n


def grow(good: np.ndarray, everything: np.ndarray, seed: int = 5) -> Forest:
    rng = np.random.default_rng(seed)
    roots, feature, split, left, path = [], [], [], [], []

    def add() -> int:
        for values, empty in ((feature, -1), (split, 0.0), (left, 0), (path, 0.0)):
            values.append(empty)
        return len(feature) - 1

    def fill(node: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> None:
        wide = np.flatnonzero(high > low)
        if len(rows) < 2 or depth == DEPTH or not len(wide):
            path[node] = depth + _rest_of_path(len(rows))
            return
        f = rng.choice(wide)
        at = rng.uniform(low[f], high[f])
        feature[node], split[node], left[node] = f, at, add()
        add()
        inside, outside = high.copy(), low.copy()
        inside[f] = outside[f] = at
        right = rows[:, f] >= at
        fill(left[node], rows[~right], low, inside, depth + 1)
        fill(left[node] + 1, rows[right], outside, high, depth + 1)

    for _ in range(TREES):
        roots.append(add())
        sample = good[rng.choice(len(good), min(SAMPLE, len(good)), replace=False)]
        fill(roots[-1], sample, everything.min(axis=0), everything.max(axis=0), 0)
    return Forest(*map(np.array, (roots, feature, split, left, path)))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Forest | None:
    """Forest and threshold from at most ``training_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk; rows with nulls are left out).
    Without labels of both kinds there is no forest.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    chosen = F.broadcast(chosen)  # at most training_rows short rows
    measured = measure(docs.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id").select("doc_id", "quality", "features")
    rows = sorted(measured.collect(), key=str)  # a few numbers for each of the chosen documents
    good = np.array([r.quality == 1 for r in rows], bool)
    if not good.any() or good.all():
        return None
    features = np.array([r.features for r in rows])
    forest = grow(features[good], features)
    forest.threshold = float(np.quantile(forest.path_lengths(features[good]), LOST_SHARE))
    return forest


def measure(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """(``doc_id``, the counts, ``features``, ``path_length``) of each row; the last is null without a forest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in text_batches(batches):
            counts, features = zip(*(statistics(t, hashes) for t in texts))
            paths = forest.path_lengths(np.array(features)) if forest else [None] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    *(pa.array(c, pa.int64()) for c in zip(*counts)),
                    pa.array(features, pa.list_(pa.float64())),
                    pa.array(paths, pa.float64()),
                ],
                ["doc_id", *COUNTS, "features", "path_length"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, {columns}, features array<double>, path_length double")


def judge(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Counts of each document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated
    five-word windows.  ``kept``: neither that nor junk to the forest.  Needs ``doc_id``
    and ``text``; other columns are left out; repeated rows are judged each.
    """
    ship_package(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    normal = F.lit(True) if forest is None else F.col("path_length") >= forest.threshold
    return measure(docs, forest).select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & normal).alias("kept"), "path_length")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit(docs, read_table(spark, data_dir, "labels")))
