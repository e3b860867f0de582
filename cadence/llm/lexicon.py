"""A minimal acyclic automaton that maps words to token ids.

Words with equal endings share their states, and each edge knows how many
words lie before it, so walking a word also yields its rank among all words;
the rank points to the word's ids.  The whole lexicon is a few flat arrays
in one file, which every worker maps into memory instead of loading.
"""

from __future__ import annotations

import json

import numpy as np


class Lexicon:
    """Read side: looks up many words at once in a memory-mapped file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            header = json.loads(file.readline())
            start = file.tell()
        self.words, self.longest = header["words"], header["longest"]
        for name, dtype, count in header["arrays"]:
            # np.memmap can't map nothing.
            values = np.memmap(path, dtype, "r", start, (count,)) if count else np.zeros(0, dtype)
            setattr(self, name, values)
            start += values.nbytes

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word among the lexicon's words, -1 if it isn't one."""
        result = np.full(len(words), -1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if not self.words or not len(words):
            return result
        live = np.flatnonzero((sizes > 0) & (sizes <= self.longest))
        letters = np.array([words[i] for i in live.tolist()], f"S{self.longest}").view(np.uint8).reshape(len(live), self.longest)
        state, rank = np.zeros(len(live), np.int64), np.zeros(len(live), np.int64)
        for step in range(self.longest):
            ended = sizes[live] == step
            result[live[ended]] = np.where(self.final[state[ended]], rank[ended], -1)
            live, letters, state, rank = (x[~ended] for x in (live, letters, state, rank))
            wanted = state * 256 + letters[:, step]
            edge = np.minimum(np.searchsorted(self.edge_keys, wanted), len(self.edge_keys) - 1)
            found = self.edge_keys[edge] == wanted
            live, letters, edge, rank = (x[found] for x in (live, letters, edge, rank))
            rank = rank + self.edge_skips[edge]
            state = self.edge_targets[edge].astype(np.int64)
        result[live] = np.where(self.final[state], rank, -1)
        return result

    def ids(self, rank: int) -> np.ndarray:
        return self.id_values[self.id_starts[rank] : self.id_starts[rank + 1]]


def write_lexicon(entries: dict[bytes, np.ndarray], path: str) -> None:
    """Compile words (UTF-8, not empty) with their token ids into one file.

    Words are added in order; once a word leaves a branch, the branch is
    final and is replaced by an equal one seen before, if there is any.
    """
    words = sorted(entries)
    known: dict[tuple, int] = {}
    # A state is [final, {letter: child}]; frozen children are numbers into `frozen`.
    frozen: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    open_path: list[list] = [[False, {}]]

    def close(depth: int, last: bytes) -> None:
        while len(open_path) > depth + 1:
            final, edges = open_path.pop()
            signature = (final, tuple(edges.items()))
            if signature not in known:
                known[signature] = len(frozen)
                frozen.append(signature)
            open_path[-1][1][last[len(open_path) - 1]] = known[signature]

    previous = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, previous)) if a != b), min(len(word), len(previous)))
        close(shared, previous)
        open_path.extend([False, {}] for _ in word[shared:])
        open_path[-1][0] = True
        previous = word
    close(0, previous)

    # The root comes first; children were frozen before their parents, so counts are ready in order.
    counts = np.zeros(len(frozen), np.int64)
    for i, (final, edges) in enumerate(frozen):
        counts[i] = final + sum(counts[child] for _, child in edges)
    keys, skips, targets = [], [], []
    for state, (final, edges) in enumerate([(False, tuple(open_path[0][1].items())), *frozen]):
        before = int(final)
        for letter, child in edges:
            keys.append(state * 256 + letter)
            skips.append(before)
            targets.append(child + 1)
            before += int(counts[child])
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(entries[w]) for w in words], out=starts[1:]) if words else None
    arrays = {
        "edge_keys": np.array(keys, np.int64),
        "edge_skips": np.array(skips, np.int32),
        "edge_targets": np.array(targets, np.int32),
        "final": np.array([False, *(f for f, _ in frozen)], np.bool_),
        "id_starts": starts,
        "id_values": np.concatenate([entries[w] for w in words]).astype("<u4") if words else np.zeros(0, "<u4"),
    }
    header = {
        "words": len(words),
        "longest": max(map(len, words), default=0),
        "arrays": [(name, values.dtype.str, len(values)) for name, values in arrays.items()],
    }
    with open(path, "wb") as file:
        file.write(json.dumps(header).encode() + b"\n")
        for values in arrays.values():
            file.write(values.tobytes())
