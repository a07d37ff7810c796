"""Hashes of words and word shingles for whole batches of texts.

Words are maximal runs of bytes other than ASCII white space, with A-Z
lower-cased. Everything works on UTF-8 bytes in NumPy, so a batch costs a few
passes over its bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240117)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64. Tasks get it empty and fill their own."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return type(self), ()

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            tables = np.full((2, max(n, 1 << 20)), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
            tables[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(tables, axis=1)
        return self.up[:n], self.down


_powers = _Powers()


def slices(texts: list[bytes], limit: int = 1 << 19) -> Iterator[list[bytes]]:
    """Cut a batch into runs of about ``limit`` bytes; a longer text is a run of its own."""
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > limit:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t)
    if run:
        yield run


def find_words(texts: list[bytes], breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one run of lower-cased bytes, the starts and ends of words in it, and first.

    Words of text i have the numbers from first[i] up to, not including, first[i + 1].
    ``breaks`` says of each byte value whether it parts words.
    """
    raw = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    edge = np.diff(breaks[raw].astype(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    return raw, starts, ends, np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over the bytes."""
    up, down = _powers.first(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text of one to four words is one shingle; a text without words has none.
    """
    for run in slices(texts):
        *found, first = find_words(run)
        words = hash_words(*found)
        n = len(words) - SHINGLE_WORDS + 1
        grams = np.zeros(max(n, 0), np.uint64)
        for j, place in enumerate(_PLACES):
            grams += words[j:j + n] * place if n > 0 else grams
        grams = mix(grams)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * _PLACES[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
