"""Words and word shingles of many texts as 64-bit hashes, in NumPy.

Works on UTF-8 bytes: a word is a run of bytes other than the six ASCII white
space characters, with A-Z lower-cased.  A word's hash is a polynomial of its
bytes, taken from one running sum over all bytes of a slice of texts, so no
Python code runs for single words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from catalink.llm.tokens import text_slices

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


#: The longest run of powers asked for so far, which serves shorter ones too.
_held: list[np.ndarray] = [np.ones(1, _U)] * 2


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if size > len(_held[0]):
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(1 << size.bit_length(), base, _U)
            factors[0] = 1
            _held[i] = np.multiply.accumulate(factors, out=factors)
    return [run[:size] for run in _held]


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: the lower-cased byte plus one, and whether it is white space."""
    lower = np.arange(256)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return (lower + 1).astype(_U), space


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """For each code point: 0 for punctuation, white space and controls, 1 for other symbols, 2 for the rest."""
    kinds = {"P": 0, "Z": 0, "C": 0, "S": 1}
    return np.array([kinds.get(unicodedata.category(chr(c))[0], 2) for c in range(sys.maxunicode + 1)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Words:
    """Words of some texts in a row: their hashes, the ``len(texts) + 1``
    ``bounds`` of each text's words, and where they start and end in ``data``,
    the bytes of all texts with one space around each (text ``i`` from ``begin[i]``)."""

    def __init__(self, texts: Sequence[str]):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
        values, space = _byte_tables()
        power, inverse = _powers(len(self.data))
        gap = space[self.data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self._trim(texts)
        total = np.cumsum(values[self.data] * power)
        self.hashes = mix((total[self.ends - 1] - total[self.starts - 1]) * inverse[self.starts])
        self.begin = np.cumsum([1] + [len(r) + 1 for r in raw])
        self.bounds = np.searchsorted(self.starts, self.begin)

    def _trim(self, texts: Sequence[str]) -> None:
        """Leaves words as they are."""

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word in code points of its own text."""
        count = np.cumsum((self.data & 0xC0) != 0x80)
        first = np.repeat(count[self.begin[:-1] - 1], np.diff(self.bounds))
        return count[self.starts] - 1 - first, count[self.ends - 1] - first


class BareWords(Words):
    """Words in any case and without the punctuation and symbols around them.

    A word of symbols alone, like a plus sign, stays; punctuation alone is no
    word.  ``closes`` tells after which words a sentence ends.
    """

    def __init__(self, texts: Sequence[str]):
        super().__init__([t.casefold() for t in texts])

    def _trim(self, texts: Sequence[str]) -> None:
        points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = np.repeat(_character_kinds()[points], np.diff(np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))))
        heads, tails = self.starts, self.ends
        starts, ends = heads.copy(), heads.copy()
        for kind in (1, 2):  # letters and digits, where a word has any, overrule symbols
            solid = np.flatnonzero(kinds >= kind)
            first, last = np.searchsorted(solid, heads), np.searchsorted(solid, tails)
            some = last > first
            starts[some], ends[some] = solid[first[some]], solid[last[some] - 1] + 1
        kept = ends > starts
        self.starts, self.ends = starts[kept], ends[kept]
        stops = np.cumsum(np.isin(self.data, np.frombuffer(b".!?", np.uint8)))
        self.closes = stops[np.append(heads[kept][1:], len(self.data)) - 1] > stops[self.ends - 1]


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``words[start:end]`` of word hashes, whatever its length."""
    power, inverse = _powers(len(words))
    total = np.concatenate([[_U(0)], np.cumsum(words * power)])
    return mix((total[ends] - total[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words (one run less ``width - 1`` words in all)."""
    out = words[: max(0, len(words) - width + 1)].copy()
    for i in range(1, width):
        out *= _U(_BASE)
        out += words[i : i + len(out)]
    return mix(out)


def shingle_sets(texts: Sequence[str], width: int = 5) -> Iterator[np.ndarray]:
    """Per text its distinct word shingles as sorted hashes; fewer words make
    one shingle, and a text without words has none."""
    for a, b in text_slices(texts, 500_000):
        found = Words(texts[a:b])
        words, bounds = found.hashes, found.bounds
        runs = shingle_hashes(words, width)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if stop - start >= width:
                own = np.sort(runs[start : stop - width + 1])
                yield own[np.insert(own[1:] != own[:-1], 0, True)]
            elif stop > start:
                # Its length keeps a short text apart from every full shingle.
                yield shingle_hashes(words[start:stop], stop - start) ^ _U(stop - start)
            else:
                yield words[:0]


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of universal hash functions on 32 bits."""
    rng = np.random.default_rng(seed)
    return (
        rng.integers(0, 1 << 63, count, _U) * _U(2) + _U(1),
        rng.integers(0, 1 << 63, count, _U),
    )


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per hash function its least value over ``shingles`` (at least one), as uint32."""
    least = np.full(len(multipliers), 0xFFFFFFFF, _U)
    for at in range(0, len(shingles), 1024):  # stays in the processor's cache
        part = (shingles[at : at + 1024, None] * multipliers + offsets) >> _U(32)
        np.minimum(least, part.min(0), out=least)
    return least.astype(np.uint32)
