"""Near-duplicate texts: an exact similarity join on sets of word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Each set is put in one order for the whole corpus, rare n-grams
first.  Linked texts must then share some n-grams within a short prefix of that
order, so only prefixes are joined.  The size of the sets, the positions
of the shared n-grams and their number rule out most pairs; what is left is verified once.

Groups of copies never turn into all of their pairs.  Texts with equal words
are one text here.  Of the others, each is first verified against one hub: of
the texts that share an n-gram, the one in which it comes earliest and which
so has the fewest n-grams of its own.  Only texts that this leaves in
different groups are paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import WordHashes, scramble, text_batches, window_hashes
from cadence.operators.graph import star_components
from cadence.session import checkpoint_root, ship_package
from cadence.sources.tables import read_table

# Counters that order n-grams by frequency: a fixed size, whatever the corpus holds.
COUNTERS = 1 << 18
# N-grams that the prefixes of linked texts have in common.  Each one more makes the prefixes
# longer by one, but texts that share a rare n-gram by chance seldom share several.
COMMON = 3
# Parts of the hash space whose n-gram counts stand for a whole set in the suffix filter.
RANGES = 8
SLOTS = 1 << 24


def shingles(words: list[bytes], length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, an empty one none."""
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), min(length, len(words))))


def counter_of(grams: np.ndarray) -> np.ndarray:
    return (scramble(grams) % np.uint64(COUNTERS)).astype(np.int64)


def gram_counts(docs: DataFrame, length: int) -> np.ndarray:
    """How often the n-grams of each counter occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(COUNTERS, np.int64)
        for _, texts in text_batches(batches):
            words = (hashes.of((t or b"").lower().split()) for t in texts)
            grams = [window_hashes(w, min(length, len(w))) for w in words if len(w)]
            if not grams:
                continue
            total += np.bincount(counter_of(np.concatenate(grams)), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    result = np.zeros(COUNTERS, np.int64)
    for batch in counts.toArrow().to_batches():  # one row a counter at most
        result[batch.column("counter").to_numpy()] = batch.column("n").to_numpy()
    return result


def _least_overlap(a: Column | int, b: Column | int, percent: int) -> Column:
    """Smallest intersection at which sets of sizes ``a`` and ``b`` reach the similarity."""
    return F.ceil((a + b) * percent / F.lit(100.0 + percent) - 1e-9)


def prefixes(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(``doc_id``, ``words_key``, ``n``, ``ranges``, ``prefix``) of every text.

    ``words_key`` is a 128-bit hash of the lower-case words, null without words.
    ``ranges`` counts the n-grams of each hash range.  ``prefix`` holds the first n - ceil(n * percent / 100) + ``COMMON``
    n-grams, or all: only so many can lie before the last ``COMMON`` that a text shares with one it links to.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(gram_counts(docs, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, frequency = WordHashes(), counts.value
        for part, texts in text_batches(batches):
            keys, sizes, ranges, found = [], [], [], []
            for text in texts:
                words = (text or b"").lower().split()
                grams = shingles(words, length, hashes)
                keys.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                sizes.append(len(grams))
                ranges.append(np.bincount((grams >> np.uint64(61)).astype(np.int64), minlength=RANGES).tolist())
                keep = min(len(grams), len(grams) - -(-len(grams) * percent // 100) + COMMON)
                # Grams come sorted, so a stable sort orders ties alike in every text.
                order = np.argsort(frequency[counter_of(grams)], kind="stable")[:keep]
                found.append(grams[order].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(keys, pa.binary()),
                    pa.array(sizes, pa.int32()),
                    pa.array(ranges, pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                ],
                ["doc_id", "words_key", "n", "ranges", "prefix"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id}, words_key binary, n int, ranges array<int>, prefix array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def slot_of(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def slots_of(ids: DataFrame) -> np.ndarray:
    """A fixed number of slots, true where an ``id`` falls: tells most other ids apart."""
    words = ids.select(slot_of("id").alias("slot")).groupBy(F.floor(F.col("slot") / 32).alias("word"))
    words = words.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 32).cast("int"))).alias("bits")).toArrow()
    result = np.zeros(SLOTS // 32, "<u4")  # one row for each 32 slots at most
    result[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return np.unpackbits(result.view(np.uint8), bitorder="little").view(bool)


def gram_sets(docs: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """(``id``, ``grams``): the whole n-gram sets of texts with the given ids, and of a few others.

    Texts are picked where they are read, so none of them is shuffled.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(slots_of(ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, slots = WordHashes(), np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            picked = batch.filter(pa.array(slots[batch.column("slot").to_numpy()]))
            for part, texts in text_batches([picked]):
                found = [shingles((t or b"").lower().split(), length, hashes).view(np.int64) for t in texts]
                offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
                grams = pa.ListArray.from_arrays(offsets, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), grams], ["id", "grams"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    slotted = docs.where("doc_id IS NOT NULL").select("doc_id", "text", slot_of("doc_id").alias("slot"))
    return slotted.mapInArrow(run, f"id {doc_id}, grams array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two postings of one n-gram.

    At the first n-gram that two sets share, all they have in common lies
    from there on, so the shorter rest must hold the smallest overlap; at the
    next ones it may lack those before.
    """
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(na - F.col(f"{a}.at"), nb - F.col(f"{b}.at"))
    return (F.least(na, nb) * 100 >= F.greatest(na, nb) * percent) & (rest + COMMON > _least_overlap(na, nb, percent))


def _least_common(a: Column, b: Column, percent: int) -> Column:
    """N-grams that two sets of these sizes must share within their prefixes to reach the similarity."""
    return F.least(F.lit(COMMON), F.ceil(F.least(a, b) * percent / F.lit(100.0) - 1e-9))


def _suffixes_may_match(a: str, b: str, percent: int) -> Column:
    """Suffix filter: n-grams of each hash range that one set has more of than the other are not shared."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum((F.abs(F.col(f"{a}.ranges")[i] - F.col(f"{b}.ranges")[i]) for i in range(RANGES)), F.lit(0))
    return differ <= na + nb - 2 * _least_overlap(na, nb, percent)


def _verify(docs: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of ids whose sets reach the similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = gram_sets(docs, ids, length)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b").checkpoint()


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Needs ``doc_id`` and ``text``; other columns are left out.  Returns a row for each
    input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the least
    ``doc_id`` reachable by links, itself included.  Texts without words, and
    null ones, link with nothing.  Rows that share a ``doc_id`` share a group.  A
    row whose ``doc_id`` is null gets the group of rows with the same words, or null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = prefixes(docs, length, percent).checkpoint()
    known = F.col("words_key").isNotNull() & F.col("doc_id").isNotNull()
    classes = texts.where(known).groupBy("words_key").agg(F.min("doc_id").alias("id"))
    first = texts.where(known).join(
        classes.select("words_key", F.col("id").alias("doc_id")), ["words_key", "doc_id"], "left_semi"
    )
    postings = first.select("doc_id", "n", F.posexplode("prefix").alias("at", "gram")).select(
        F.col("doc_id").alias("id"), "n", "at", "gram"
    )
    repeated = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("gram")
    shared = postings.join(repeated, "gram").checkpoint()

    hubs = shared.groupBy("gram").agg(F.min(F.struct("at", "n", "id")).alias("hub"))
    # Each text is tried against one hub, that of most of its n-grams, so there are no more pairs than texts.
    best = (
        shared.select("gram", F.struct("id", "n", "at").alias("p"))
        .join(hubs, "gram")
        .where((F.col("p.id") != F.col("hub.id")) & _may_link("p", "hub", percent))
        .groupBy("p.id", F.col("hub.id").alias("hub"), _least_common(F.col("p.n"), F.col("hub.n"), percent).alias("least"))
        .agg(F.count(F.lit(1)).alias("grams"))
        .where("grams >= least")
        .groupBy("id")
        .agg(F.max(F.struct("grams", "hub")).alias("best"))
    )
    tried = (
        best.select(F.least("id", "best.hub").alias("a"), F.greatest("id", "best.hub").alias("b")).distinct().checkpoint()
    )
    links = _verify(docs, tried, length, percent)

    # What the hubs have joined needs no more pairs; n-grams within one group need none at all.
    grouped = shared.join(star_components(links), "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = grouped.groupBy("gram").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    ranges = first.select(F.col("doc_id").alias("id"), "n", "ranges")
    rest = grouped.join(mixed.select("gram"), "gram").join(ranges, ["id", "n"])
    left, right = rest.alias("l"), rest.alias("r")
    across = (
        left.join(
            right,
            (F.col("l.gram") == F.col("r.gram"))
            & (F.col("l.id") < F.col("r.id"))
            & (F.col("l.label") != F.col("r.label"))
            & _may_link("l", "r", percent)
            & _suffixes_may_match("l", "r", percent),
        )
        .groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b"), _least_common(F.col("l.n"), F.col("r.n"), percent).alias("least"))
        .agg(F.count(F.lit(1)).alias("grams"))
        .where("grams >= least")
        .select("a", "b")
        .join(tried, ["a", "b"], "left_anti")
        .checkpoint()
    )
    groups = star_components(links.unionByName(_verify(docs, across, length, percent)))
    labels = classes.join(groups, "id", "left").select("words_key", F.coalesce("label", "id").alias("component_id"))
    return texts.join(labels, "words_key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the least ``doc_id`` of each group stays.

    All columns are kept.  Rows with a null ``doc_id`` stay.
    """
    groups = near_duplicate_groups(docs, length, percent)
    dropped = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their word triples."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), length=3, percent=90)
