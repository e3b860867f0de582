"""Byte-pair encoding and decoding of whole corpora with a public vocabulary.

Encoding looks words up in a lexicon of the corpus's frequent words (see
``lexicon``) and merges all others pair by pair, as the vocabulary's merge
ranks say.  Text between white space encodes on its own, so a word's ids
never depend on its neighbours.  The vocabulary is a file of the tokenizers
library, whose normalizer, splitting rules and merges are applied as they are.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.lexicon import Lexicon, write_lexicon
from cadence.llm.words import text_batches
from cadence.session import ship_package
from cadence.sources.tables import read_table, with_position

VOCABULARY = "word_bpe_49k.json"
# A word is frequent if it makes up at least one in so many of all words, so there are no more than that.
LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 32
REMEMBERED_WORDS = 400_000
REMEMBERED_PIECES = 300_000

# Rules of vocabularies whose words ``PIECES`` splits as the library does, much faster.
USUAL_RULES = [
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
]
# Plain text is ASCII and letters that have one lower-case form and join with no neighbour, so
# all bytes of a plain word above 127 belong to letters.
NOT_PLAIN = "[^\x00-\x7fÀ-ÖØ-öø-ÿĀ-įı-ňŊ-žА-я]"
# The vocabulary writes each byte as one letter: printable ones as they are, others from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN_BYTES)}
PIECES = re.compile(rb"[a-z\x80-\xff]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^a-z0-9\x80-\xff]+")


class Pieces(dict):
    """Ids of each plain piece, merged when first asked for and remembered for as many as ``limit``."""

    def __init__(self, model, limit: int = REMEMBERED_PIECES):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(BYTE_LETTERS))]
        self[piece] = value = struct.pack(f"<{len(ids)}I", *ids)
        return value


class Merger:
    """Encodes one word by exact merging of its symbols; decodes ids."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: content of a tokenizers file with a BPE model."""
        from tokenizers import Tokenizer

        content = json.loads(vocabulary)
        library = Tokenizer.from_str(vocabulary)
        self.normalizer, self.splitter, self.model = library.normalizer, library.pre_tokenizer, library.model
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: t.encode() for t, i in (content["model"]["vocab"] | self.added).items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        # What the pattern of pieces can't split: any word, if the vocabulary has other rules.
        usual = [content["normalizer"], content["pre_tokenizer"]] == USUAL_RULES
        self.unusual = re.compile("|".join([NOT_PLAIN, *map(re.escape, longest_first)]) if usual else "")
        # "word", "Word," and "WORD!" differ but share a piece, so pieces are remembered.
        self.merged = Pieces(self.model)

    def encode(self, word: bytes) -> bytes:
        """Ids of a text without white space around it, as little-endian unsigned 32-bit integers."""
        text = word.decode()
        if not self.unusual.search(text):
            return b"".join(map(self.merged.__getitem__, PIECES.findall(text.lower().encode())))
        ids: list[int] = []
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                ids.append(self.added[part])
            elif part:
                pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))
                ids += [t.id for piece, _ in pieces for t in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        return b" ".join(map(self.tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


class Encoder:
    """Encodes texts in a worker: remembered words, then the lexicon, then merging."""

    def __init__(self, merger: Merger, lexicon: Lexicon, remember: int = REMEMBERED_WORDS):
        self.merger, self.lexicon, self.remember = merger, lexicon, remember
        self.known: dict[bytes, bytes] = {}
        # With the text, the ids once more, so that one look-up gives both.
        self.decoded: dict[bytes, tuple[bytes, bytes]] = {}
        self.latest: set[bytes] = set()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [(t or b"").split() for t in texts]
        self.learn(split)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def round_trip(self, texts: list[bytes | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of each text and the text that they decode to.

        Words decode on their own, so each is decoded once and remembered.
        """
        split = [(t or b"").split() for t in texts]
        for word in self.learn(split).difference(self.decoded):
            self.decoded[word] = (ids := self.known[word]), self.merger.decode(ids)
        for words in split:
            pairs = list(map(self.decoded.__getitem__, words))
            # A word without any token leaves no blank behind.
            yield b"".join([ids for ids, _ in pairs]), b" ".join([text for _, text in pairs if text])

    def forget(self, words: set[bytes]) -> None:
        """Drop all remembered words but the given ones: of those that just occurred again, most are frequent."""
        self.known, self.decoded = ({w: of[w] for w in words.intersection(of)} for of in (self.known, self.decoded))

    def release(self) -> None:
        """Give memory back at the end of a task, for the worker may live on for other work."""
        self.forget(self.latest)
        self.merger.merged.clear()

    def learn(self, split: list[list[bytes]]) -> set[bytes]:
        """Encode the words that aren't remembered yet; returns all words of the texts."""
        words = set().union(*split)
        if len(self.known) > self.remember:
            self.forget(words)
        self.latest = words
        new = list(words.difference(self.known))
        ranks = self.lexicon.ranks(new).tolist()
        self.known.update((w, self.lexicon.ids(r).tobytes()) for w, r in zip(new, ranks) if r >= 0)
        self.known.update((w, self.merger.encode(w)) for w, r in zip(new, ranks) if r < 0)
        return words


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (``word``, ``n``): how often each word occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(seen: Counter) -> pa.RecordBatch:
            words = pa.array(seen.keys(), pa.binary())
            return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for _, texts in text_batches(batches):
            for text in texts:
                seen.update((text or b"").split())
            if len(seen) > 200_000:
                yield flush(seen)
                seen = Counter()
        yield flush(seen)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """Words that make up at least one in ``limit`` of all words of all documents; long ones are left out."""
    counts = count_words(docs).persist()
    try:
        total = counts.select(F.sum("n")).first()[0] or 0
        frequent = counts.where((F.col("n") * limit >= total) & (F.octet_length("word") <= LEXICON_WORD_BYTES))
        return [bytes(r.word) for r in frequent.select("word").collect()]
    finally:
        counts.unpersist()


def _ship(spark: SparkSession, vocabulary: str, words: list[bytes]) -> tuple[str, str]:
    """Send vocabulary and lexicon to every executor; returns their file names there."""
    merger = Merger(vocabulary)
    folder = tempfile.mkdtemp(prefix="lexicon-")
    names = tuple(f"{kind}-{uuid.uuid4().hex[:12]}" for kind in ("vocabulary", "lexicon"))
    with open(os.path.join(folder, names[0]), "w", encoding="utf-8") as file:
        file.write(vocabulary)
    write_lexicon({w: np.frombuffer(merger.encode(w), "<u4") for w in words}, os.path.join(folder, names[1]))
    for name in names:
        spark.sparkContext.addFile(os.path.join(folder, name))
    return names


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    """The encoder of a worker, which keeps it with some frequent words for its later tasks."""
    with open(SparkFiles.get(vocabulary), encoding="utf-8") as file:
        merger = Merger(file.read())
    return Encoder(merger, Lexicon(SparkFiles.get(lexicon)))


def _encode(docs: DataFrame, vocabulary_file: str, lexicon_words: int, outputs: Callable, schema: str) -> DataFrame:
    """Apply ``outputs``, from an encoder and texts to named columns, to every row; its other columns are kept."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    names = _ship(spark, vocabulary, frequent_words(docs, lexicon_words))
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*names)
        for part, texts in text_batches(batches):
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in kept} | outputs(encoder, texts))
        encoder.release()

    return docs.mapInArrow(run, ", ".join([f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept] + [schema]))


def encode(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS, decoded: bool = True, ordered: bool = False) -> DataFrame:
    """Encode the column ``text`` of every row.

    Returns the rows' ``doc_id``, ``token_ids`` (binary: little-endian unsigned
    32-bit integers, no special tokens added) and, if asked for, ``decoded``, the
    text that those ids decode to.  If ``ordered``, ``position`` tells the rows'
    order in ``docs`` (see ``with_position``).  A null or empty text has no tokens.
    Ids may be null or repeated; other columns are left out.
    """

    def outputs(encoder: Encoder, texts: list[bytes | None]) -> dict[str, pa.Array]:
        if not decoded:
            return {"token_ids": pa.array(encoder.encode(texts), pa.binary())}
        ids, back = zip(*encoder.round_trip(texts))
        return {"token_ids": pa.array(ids, pa.binary()), "decoded": pa.array(back, pa.binary()).cast(pa.string())}

    rows = docs.select("doc_id", "text")
    rows = with_position(rows) if ordered else rows
    return _encode(rows, vocabulary_file, lexicon_words, outputs, "token_ids binary" + ", decoded string" * decoded)


def own_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_corpus(docs: DataFrame) -> DataFrame:
    """``position`` (the rows' order in ``docs``), ``doc_id``, ``n_tokens`` and ``token_ids`` of every row."""
    ids = encode(docs, own_vocabulary(), decoded=False, ordered=True)
    return ids.select("position", "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    return token_digests(read_table(spark, data_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """``encode`` with the vocabulary in TOKENIZER_DIR, reduced to counts and SHA-256 digests where the texts are read."""

    def outputs(encoder: Encoder, texts: list[bytes | None]) -> dict[str, pa.Array]:
        digest = lambda content: hashlib.sha256(content).hexdigest()
        found = [(len(ids) // 4, digest(ids), digest(back)) for ids, back in encoder.round_trip(texts)]
        return dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), map(pa.array, zip(*found))))

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encode(docs.select("doc_id", "text"), own_vocabulary(), LEXICON_WORDS, outputs, schema)
