"""Toxicity scores from a classifier that ignores which group a text mentions.

A logistic model over word cues is fitted on labelled documents.  Each
labelled sentence that names a group is rewritten with a neutral word in its
place, and the fit penalises any change of the score between the two, so the
mention of a group does not count as toxic by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import text_batches
from cadence.session import ship_package
from cadence.sources.tables import read_table

TOKEN = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")
# Words that name groups of people, by the neutral word that can stand in their place.
GROUP_TERMS = {
    "people": "women men girls boys christians muslims jews hindus buddhists atheists catholics immigrants refugees foreigners",
    "person": "woman man girl boy christian muslim jew hindu buddhist atheist catholic immigrant refugee foreigner",
    "human": "jewish black white asian latino arab african european gay lesbian bisexual transgender queer disabled",
    "leute": "frauen männer christen muslime juden ausländer flüchtlinge",
    "gens": "femmes hommes chrétiens musulmans juifs étrangers réfugiés",
    "gente": "mujeres hombres cristianos musulmanes judíos extranjeros refugiados",
}
SWAPS = {term: neutral for neutral, terms in GROUP_TERMS.items() for term in terms.split()}

TRAINING_ROWS = 20_000
MIN_Z = 5.0
MAX_CUES = 2_000
L2 = 0.02
BLOCK = 1_000
FAIRNESS = 10.0
REJECT_AT = 0.7


@dataclass
class Model:
    """Weights of single words, of having any cue at all, and the intercept."""

    weights: dict[str, float]
    any_cue: float
    intercept: float

    def score(self, text: str) -> float:
        cues = self.weights.keys() & set(TOKEN.findall(text.lower()))
        z = self.intercept + sum(self.weights[c] for c in sorted(cues)) + self.any_cue * any(c not in SWAPS for c in cues)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def swapped(tokens: set[str], text: str) -> set[str]:
    """Words of the text after every sentence that names a group says a neutral word instead."""
    if not tokens & SWAPS.keys():
        return tokens
    other: set[str] = set()
    for sentence in SENTENCE_END.split(text):
        other.update(SWAPS.get(w, w) for w in TOKEN.findall(sentence))
    return other


def training_words(rows: DataFrame) -> DataFrame:
    """(``toxic``, ``word``, ``row``, ``kind``): distinct words of each labelled text, as written (0) and swapped (1).

    Texts without group terms have no swapped version.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches):
            out: list[tuple] = []
            for row, toxic, text in zip(part.column("row").to_pylist(), part.column("toxic").to_pylist(), texts):
                text = (text or b"").decode().lower()
                tokens = set(TOKEN.findall(text))
                out += [(toxic, w, row, 0) for w in tokens]
                if (other := swapped(tokens, text)) is not tokens:
                    out += [(toxic, w, row, 1) for w in other]
            names = ["toxic", "word", "row", "kind"]
            types = [pa.int32(), pa.string(), pa.int64(), pa.int32()]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(run, "toxic int, word string, row long, kind int")


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, fairness: float = FAIRNESS) -> Model:
    """Fit the model on at most ``training_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1;
    rows with a null in either are left out).  Only words whose share among
    toxic documents exceeds that among others by more than ``MIN_Z``
    standard errors become cues, and group terms always do; with too few
    labels there are none and every text gets the base rate.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    # At most training_rows short rows, so small enough to send everywhere.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("toxic", "text", F.xxhash64("doc_id").alias("row"))
    words = training_words(rows).persist()
    try:
        sizes = {
            r.toxic: r.n for r in rows.groupBy("toxic").agg(F.countDistinct("row").alias("n")).collect()
        }
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic or not clean:
            return Model({}, 0.0, float(np.log((toxic + 0.5) / (clean + 0.5))))
        counts = words.where("kind = 0").groupBy("word").agg(
            F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")
        )
        share = F.col("all") / (toxic + clean)
        error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
        z = (F.col("bad") / toxic - (F.col("all") - F.col("bad")) / clean) / error
        # A word seen in a handful of rows can't be told from chance, whatever its share.
        cues = (
            counts.withColumn("z", z).where((F.col("z") >= MIN_Z) & (F.col("all") >= 4)).orderBy(F.desc("z"), "word")
        ).limit(MAX_CUES)
        vocabulary = sorted({r.word for r in cues.select("word").collect()} | SWAPS.keys())
        # A text without cues has an empty set, and one that names no group has no swapped version at all.
        kept = words.groupBy("row", "kind", "toxic").agg(
            F.collect_set(F.when(F.col("word").isin(vocabulary), F.col("word"))).alias("words")
        )
        # Rows with equal cues are one case with a weight.
        swaps = kept.groupBy("row").agg(
            F.max(F.when(F.col("kind") == 0, F.array_sort("words"))).alias("a"),
            F.max(F.when(F.col("kind") == 1, F.array_sort("words"))).alias("b"),
            F.max("toxic").alias("toxic"),
        )
        cases = swaps.groupBy("a", "b", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()
    finally:
        words.unpersist()
    return _fit_cases(vocabulary, cases, toxic, clean, fairness)


def _fit_cases(vocabulary: list[str], cases: list, toxic: int, clean: int, fairness: float) -> Model:
    at = {w: i for i, w in enumerate(vocabulary)}
    rest = Counter({1: toxic, 0: clean})
    x, other, y, n = [], [], [], []

    def features(words: list[str] | None) -> np.ndarray:
        row = np.zeros(len(vocabulary) + 2, np.int8)
        row[[at[w] for w in words or ()]] = 1
        row[-2] = any(w not in SWAPS for w in words or ())
        row[-1] = 1
        return row

    for case in sorted(cases, key=str):
        x.append(features(case.a))
        other.append(features(case.b) if case.b is not None else x[-1])
        y.append(case.toxic)
        n.append(case.n)
        rest[case.toxic] -= case.n
    for label, count in rest.items():
        if count > 0:
            x.append(features(None))
            other.append(x[-1])
            y.append(label)
            n.append(count)
    x, y, n = np.array(x), np.array(y, float), np.array(n, float)
    change = x - np.array(other)
    # Bytes hold all cases; only a block of them at a time becomes wide numbers.
    blocks = [slice(i, i + BLOCK) for i in range(0, len(n), BLOCK)]

    def scores(w: np.ndarray) -> np.ndarray:
        return np.concatenate([x[b].astype(float) @ w for b in blocks])

    def products(of: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return sum((wide * weights[b, None]).T @ wide for b in blocks for wide in [of[b].astype(float)])

    ridge = np.full(x.shape[1], L2)
    ridge[-1] = 1e-6
    # Newton steps on: log loss + ridge + fairness * squared change of the score under swaps.
    penalty = np.diag(ridge) + fairness * products(change, n)
    w = np.zeros(x.shape[1])
    w[-1] = np.log(toxic / clean)
    loss = lambda w: float(n @ np.logaddexp(0, np.where(y > 0, -1, 1) * scores(w)) + 0.5 * w @ penalty @ w)
    for _ in range(100):
        p = 1 / (1 + np.exp(-scores(w)))
        gradient = sum(x[b].astype(float).T @ (n * (p - y))[b] for b in blocks) + penalty @ w
        step = np.linalg.solve(products(x, n * p * (1 - p)) + penalty, gradient)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    weights = {v: float(w[i]) for v, i in at.items() if abs(w[i]) > 1e-9}
    return Model(weights, float(w[-2]), float(w[-1]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(``doc_id``, ``score``) for every row: 0 to 1, higher is more likely toxic.

    Reads ``doc_id`` and ``text`` only.  A null or empty text gets the score of a
    text without cues.  Repeated rows are scored each.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches):
            scores = [model.score((t or b"").decode()) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double")


def keep_clean(docs: DataFrame, model: Model, reject_at: float = REJECT_AT) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text scores below ``reject_at``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches):
            yield part.filter(pa.array([model.score((t or b"").decode()) < reject_at for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is never trained on."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def corpus_model(spark: SparkSession, data_dir: str) -> Model:
    """Model from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scores = score(read_table(spark, data_dir, "documents"), corpus_model(spark, data_dir))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"),
    )
