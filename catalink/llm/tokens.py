"""Exact, cached tokenizing of many texts with a word-level BPE file.

The tokenizer (of the ``tokenizers`` library) never merges across white space,
so a text's ids are the ids of its white-space separated chunks in a row.
Most chunks are frequent, and most new ones are a known word with other
punctuation or capitals; both are looked up instead of encoded again, which
is about five times faster than encoding whole texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks kept in a worker's memory before all but the first quarter are forgotten.
CACHE_CHUNKS = 1_200_000
#: Characters of text that are handled at once, and those that are encoded at once.
SLICE_CHARS, ENCODED_CHARS = 500_000, 2_000_000

# A Latin word in letters that have one lower-case form and are not changed by
# normalisation, then ASCII punctuation.  The tokenizer splits between them.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
# Controls that Python counts as white space and the tokenizer does not.
_ODD_SPACE = "[\x1c-\x1f]"
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the characters 128 to 255: each UTF-8
    byte as one letter, those without a printable one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    letter = [chr(b) if b in printable else chr(next(spare)) for b in range(256)]
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(128, 256)}


_BYTE_LETTERS = _byte_letters()


def text_slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[np.arange(total) + shift]


class _Chunks(dict):
    """Place of each chunk's ids, filled on first use, in ascending order."""

    def __init__(self, tokenizer):
        super().__init__()
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize
        self.ids, self.starts = array("I"), array("q", [0])

    def _at(self, place: int) -> array:
        return self.ids[self.starts[place] : self.starts[place + 1]]

    def __missing__(self, chunk: str) -> int:
        if not (word := _WORD(chunk)):
            ids = self.encode(chunk, add_special_tokens=False).ids
        elif (lower := word[1].lower()) != chunk:
            ids = self._at(self[lower])
            if word[2]:
                ids += self._at(self[word[2]])
        else:
            ids = [t.id for t in self.tokenize(chunk if chunk.isascii() else chunk.translate(_BYTE_LETTERS))]
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        place = self[chunk] = len(self.starts) - 2
        return place

    def keep_first(self, n: int) -> None:
        """Forget all chunks but the first ``n``; frequent ones come early."""
        first = list(islice(self.items(), n))
        self.clear()
        self.update(first)
        del self.starts[n + 1 :]
        del self.ids[self.starts[-1] :]


class TextEncoder:
    """Encodes lists of texts to token ids, each text followed by ``end_id``."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.end_id = end_id
        self.chunks = _Chunks(Tokenizer.from_file(path))

    def encode(self, texts: pa.Array | Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts in a row, and the ``len(texts) + 1`` bounds of each text's ids."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        # Texts stay in Arrow's memory; as Python strings a batch would take as much again.
        slices = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // ENCODED_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        parts = [self._slice(texts[a:b]) for a, b in pairwise(cuts)]
        # Arrow keeps what it has freed, unless told to return it.
        pa.default_memory_pool().release_unused()
        ids = np.concatenate([p[0] for p in parts])
        return ids, np.concatenate([[0], np.cumsum(np.concatenate([p[1] for p in parts]))]).astype(np.int64)

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.chunks) > CACHE_CHUNKS:
            self.chunks.keep_first(CACHE_CHUNKS // 4)
        if pc.any(pc.match_substring_regex(texts, _ODD_SPACE)).as_py():
            words = pa.array([_SPACE.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            words = pc.utf8_split_whitespace(texts)
        ends = words.offsets.to_numpy()[1:]
        # Each different chunk is looked up once; an empty one, at a text's end, has no ids.
        chunks = words.values.dictionary_encode()
        different = chunks.dictionary.to_numpy(zero_copy_only=False)
        place = np.fromiter(map(self.chunks.__getitem__, different), np.int64, len(different))[chunks.indices.to_numpy()]
        starts = np.array(self.chunks.starts)
        first, length = starts[place], starts[place + 1] - starts[place]
        flat = gather(np.array(self.chunks.ids, "<u4"), first, length)
        bounds = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], ends])]
        return np.insert(flat, bounds[1:], self.end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder of this Python process; its cache serves all tasks that run here."""
    return TextEncoder(path, end_id)
