"""Encoding equals the tokenizers library on odd texts; the lexicon finds exactly its words."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm.bpe import VOCABULARY, Encoder, Merger, document_tokens, encode
from cadence.llm.lexicon import Lexicon, write_lexicon

ODD = [
    None, "", "   \n\t ", "Hello, World's end isn't 42.", "Ünïcode é ΣΑΣ ß İ ﬁ", "a b c\u0085d   e",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "aaaaaaaa" * 300, "日本語 한국어 🙂👩‍👩‍👧 ́ x", "\x1c\x1d a\x1fb \x00",
    "don't DON'T 're'll !!!???... ### &&&", "x" * 5000 + " y", "﻿​ zero",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lexicon") / "words")
    write_lexicon({}, path)
    with open(vocabulary, encoding="utf-8") as file:
        return Encoder(Merger(file.read()), Lexicon(path))


def test_corpus_encodes_as_the_library_does(spark, vocabulary, library):
    rows = [(i, t, i) for i, t in enumerate(ODD)] + [(None, "no id", 0), (3, ODD[3], 0)]
    got = encode(spark.createDataFrame(rows, "doc_id long, text string, token_ids int"), vocabulary, 20).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_no_documents(spark, vocabulary):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" 'stremdl<|>\nabAB12Σ́")), max_size=40))
def test_any_text_encodes_as_the_library_does(encoder, library, text):
    got = np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist()
    assert got == library.encode(text, add_special_tokens=False).ids


def test_words_that_occur_again_stay_remembered(encoder, library):
    small = Encoder(encoder.merger, encoder.lexicon, remember=2)
    list(small.round_trip([b"the rare words", b"the others"]))
    the = small.known[b"the"], small.decoded[b"the"]
    ids, text = next(small.round_trip([b"the next"]))
    want = library.encode("the next", add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want and text.decode() == library.decode(want, skip_special_tokens=False)
    assert small.known.keys() == small.decoded.keys() == {b"the", b"next"}
    assert small.known[b"the"] is the[0] and small.decoded[b"the"] is the[1]


def test_plain_words_are_split_as_the_library_does(encoder, library):
    letters = [chr(c) for c in range(0x21, 0x460) if not chr(c).isspace()]
    words = [f"{a}{c}{b}" for c in letters for a, b in (("", ""), ("x", "Y"), ("'", "s"), ("4", "4"), ("!", "?"), ("É", "ß"))]
    words += ["'tis", "we'll", "WE'RE", "o''d", "!'s", "Ünïcode's", "x<|endoftext|>y", "e\u0301", "\x1cx\x7f"]
    for word in words:
        assert np.frombuffer(encoder.merger.encode(word.encode()), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word
    # Plain words never reach the slow rules of the library.
    assert [w for w in ("Größe,", "WORLD!", "l'été", "Привет") if encoder.merger.unusual.search(w)] == []


def test_a_released_encoder_keeps_only_words_of_the_last_texts(encoder):
    own = Encoder(encoder.merger, encoder.lexicon)
    first = list(own.round_trip([b"many words of old texts", b"the end"]))
    list(own.round_trip([b"the end"]))
    own.release()
    assert own.known.keys() == own.decoded.keys() == {b"the", b"end"} and not own.merger.merged
    assert list(own.round_trip([b"many words of old texts", b"the end"])) == first


@settings(max_examples=100, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=6), max_size=40), st.lists(st.binary(max_size=7), max_size=40))
def test_lexicon_holds_exactly_its_words(tmp_path_factory, words, others):
    path = str(tmp_path_factory.mktemp("lexicon") / "words")
    entries = {w: np.array(list(w), "<u4") for w in words}
    write_lexicon(entries, path)
    lexicon, asked = Lexicon(path), [*words, *others]
    for word, rank in zip(asked, lexicon.ranks(asked)):
        assert (rank >= 0) == (word in entries)
        if rank >= 0:
            assert lexicon.ids(rank).tolist() == list(word)


def test_registered_columns(spark, tmp_path, library):
    texts = ["Grüße, World! WORLD", None, "", "  a\tb\n", "one two " * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_tokens(spark, str(tmp_path))
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    for r in got.collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
