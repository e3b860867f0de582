"""Words of documents as arrays of hashes, shared by the text operators.

A word is a run of characters other than blank, tab, line feed, vertical
tab, form feed and carriage return: exactly what ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit hash of each word, remembered for as many words as ``limit``."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * FOLD
    values = (values ^ (values >> np.uint64(32))) * FOLD
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` consecutive words; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * MIX + hashes[i : i + n]
    return scramble(total)


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Small slices of the incoming batches, each with its texts as UTF-8 bytes (null: None).

    Slicing bounds what one step holds to a few hundred texts.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column(column).cast(pa.large_binary()).to_pylist()
