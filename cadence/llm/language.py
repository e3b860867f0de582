"""Language of texts by cross-parsing them with labelled text of each language.

A text is cut into phrases, each the longest stretch that also occurs
somewhere in the labelled text of a language.  Text of the same language
needs few, long phrases; other text needs many short ones.  A suffix automaton of the
labelled text holds every stretch of it, so one step for each letter finds
the phrases, and many texts take their steps together.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.words import text_batches
from cadence.session import ship_package
from cadence.sources.tables import read_table

# Labelled text of a language: at most this many texts, and this many letters from the middle of each.
TEXTS = 200
LETTERS = 200
# Texts are parsed in stretches of this many letters side by side; a phrase ends with its stretch.
STRETCH = 512
UNDEFINED = "und"

# Classes of characters; letters of the labelled text follow.
NOTHING, BLANK, OTHER_LETTER = 0, 1, 2
MAX_CLASSES = 256
NEW_PHRASE = -(2**31)
STATE = 2**31 - 1


@dataclass
class Languages:
    """Character classes by code point, and one parsing table that holds the automaton of each language."""

    names: list[str]
    classes: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def character_classes(letters: list[str]) -> np.ndarray:
    """Class of each code point: each of ``letters`` in either case, any other letter, or a blank."""
    classes = np.array([OTHER_LETTER if chr(c).isalpha() else BLANK for c in range(0x110000)], np.uint8)
    for number, letter in enumerate(letters, OTHER_LETTER + 1):
        for form in (letter, letter.upper()):
            if len(form) == 1:
                classes[ord(form)] = number
    return classes


def encoded(texts: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all texts in a row with blanks reduced to one, each text's count, and whether it has a letter."""
    texts = [unicodedata.normalize("NFC", t) for t in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = classes[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    before = np.concatenate([[NOTHING], codes[:-1]])[: len(codes)]
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    before[firsts] = NOTHING
    kept = (codes != BLANK) | (before != BLANK)
    text = np.repeat(np.arange(len(texts)), sizes)
    counts = np.bincount(text[kept], minlength=len(texts))
    has_letter = np.bincount(text[codes > BLANK], minlength=len(texts)) > 0
    return codes[kept], counts, has_letter


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the stretches of ``codes``; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    suffix, longest, last = [-1], [0], 0
    for code in codes:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        suffix.append(0)
        at, last = last, new
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = suffix[at]
        if at < 0:
            continue
        found = steps[at][code]
        if longest[found] > longest[at] + 1:
            # The shorter stretches that end here get a state of their own.
            split = len(steps)
            steps.append(dict(steps[found]))
            longest.append(longest[at] + 1)
            suffix.append(suffix[found])
            suffix[found] = split
            while at >= 0 and steps[at].get(code) == found:
                steps[at][code] = split
                at = suffix[at]
            found = split
        suffix[new] = found
    return steps


def parsing_table(codes: list[int], classes: int) -> np.ndarray:
    """Next position for each state and class; negative where a new phrase begins.

    Row 0 stands before the first phrase and after a letter that the
    labelled text lacks; a missing step begins a new phrase with the same letter.
    """
    steps = suffix_automaton(codes)
    fresh = np.full(classes, NEW_PHRASE, np.int64)
    for code, to in steps[0].items():
        fresh[code] = to * classes + NEW_PHRASE
    table = np.tile(fresh, (len(steps), 1))
    for state, following in enumerate(steps[1:], 1):
        table[state, list(following)] = [to * classes for to in following.values()]
    table[:, NOTHING] = 0
    return table.astype(np.int32)


def count_phrases(codes: np.ndarray, counts: np.ndarray, model: Languages) -> np.ndarray:
    """Phrases that each text (column) needs in each language (row)."""
    stretches = -(-counts // STRETCH)
    ends = np.cumsum(stretches)
    padded = np.zeros(int(stretches.sum()) * STRETCH, np.uint8)
    shift = (ends - stretches) * STRETCH - (np.cumsum(counts) - counts)
    padded[np.arange(len(codes)) + np.repeat(shift, counts)] = codes
    state = np.tile(np.zeros(1, np.int32), (len(model.names), int(stretches.sum())))
    phrases = np.zeros(state.shape, np.int64)
    offset = model.starts[:, None]
    for letters in np.ascontiguousarray(padded.reshape(-1, STRETCH).T):
        following = model.table[state + letters + offset]
        phrases += following < 0
        state = following & STATE
    total = np.concatenate([np.zeros((len(model.names), 1), np.int64), np.cumsum(phrases, axis=1)], axis=1)
    return total[:, ends] - total[:, ends - stretches]


def learn(docs: DataFrame, texts: int = TEXTS, letters: int = LETTERS) -> Languages:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    Of each language at most ``texts`` different texts are used, those with
    the smallest hashes, and at most ``letters`` letters from the middle of each.
    Without any row the model knows no language.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    # First only hashes are compared, in 64 parts for each language and then among the best of each; then the chosen texts are read.
    chosen = labelled.select("lang", "hash").distinct()
    for group in (["lang", F.col("hash") % 64], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts)
    rows = labelled.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
    middle = F.greatest(F.lit(1), ((F.length("text") - letters) / 2).cast("int"))
    sample = rows.groupBy("lang", "hash").agg(F.first(F.substring("text", middle, F.lit(letters))).alias("text"))
    by_language: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "hash").collect():
        by_language.setdefault(r.lang, []).append(r.text)
    joined = {lang: unicodedata.normalize("NFC", " ".join(parts)) for lang, parts in by_language.items()}
    seen = Counter(c for t in joined.values() for c in t.lower() if c.isalpha())
    alphabet = sorted(seen, key=lambda c: (-seen[c], c))[: MAX_CLASSES - OTHER_LETTER - 1]
    classes = character_classes(alphabet)
    width = OTHER_LETTER + 1 + len(alphabet)
    tables, weights = [], []
    for text in joined.values():
        codes = encoded([text], classes)[0]
        tables.append(parsing_table([c for c in codes.tolist() if c != OTHER_LETTER], width).ravel())
        # A phrase is told by its place in the labelled text, so it costs the logarithm of that text's length.
        weights.append(np.log(len(codes) + 1))
    starts = np.cumsum([0] + [len(t) for t in tables])[:-1].astype(np.int64)
    table = np.concatenate(tables) if tables else np.zeros(0, np.int32)
    return Languages(list(joined), classes, table, starts, np.array(weights))


def identify(docs: DataFrame, model: Languages) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) for every row, from ``text`` alone.

    The language with the fewest phrases, weighted by the length of its
    labelled text, wins; of equal ones the first by name.  ``score`` is its
    share of the likelihood of all languages.  A text that is null or has no
    letter, and every text if the model knows no language, is ``und`` with score 0.
    Texts are parsed whole, whatever their length; repeated rows are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, texts in text_batches(batches):
            codes, counts, has_letter = encoded([(t or b"").decode() for t in texts], model.classes)
            names, score = [UNDEFINED] * len(texts), np.zeros(len(texts))
            if model.names and has_letter.any():
                cost = count_phrases(codes, counts, model) * model.weights[:, None]
                best = cost.argmin(axis=0)
                score = np.where(has_letter, 1 / np.exp(cost.min(axis=0) - cost).sum(axis=0), 0)
                names = [model.names[b] if known else UNDEFINED for b, known in zip(best, has_letter)]
            arrays = [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that is never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
