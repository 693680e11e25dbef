"""Encoding of texts chunk by chunk, with the chunks met before kept in memory.

Most tokenizers never join characters across certain borders, so a text's ids
are the ids of its chunks in a row.  Frequent chunks are then encoded once per
Python worker.  The store is emptied when it is full, so it stays bounded.

A chunk starts at every space or line feed that follows something else, and
holds all white space up to its next character.  Another one starts at common
punctuation behind a letter, so that a word is one chunk whatever follows it.
Apostrophes are no border, nor are the marks that control tokens consist of.

Chunks are told apart by a 64-bit hash, which is looked up for all places of a
slice at once; only new chunks are handled one by one.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from landfall.llm.buffers import text_bytes, word_hashes

MAX_CHUNKS = 1_500_000

BREAK = np.zeros(256, dtype=bool)
BREAK[[0x20, 0x0A]] = True
#: First bytes of two-byte characters none of which is white space.
LETTER_LEAD = np.zeros(256, dtype=bool)
LETTER_LEAD[0xC3:0xE0] = True
PRINTABLE = np.zeros(256, dtype=bool)
PRINTABLE[0x21:0x7F] = True
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[list(b'.,;:!?)"*%&$#')] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[list(range(0x41, 0x5B)) + list(range(0x61, 0x7B))] = True
#: First bytes of accented Latin letters, and second bytes after 0xC3 that make a sign instead.
LATIN_LEAD = np.zeros(256, dtype=bool)
LATIN_LEAD[0xC3:0xC6] = True
SIGN_ENDS = np.zeros(256, dtype=bool)
SIGN_ENDS[[0x97, 0xB7]] = True


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts start; some borders after rarer characters are left out."""
    start = np.zeros(len(data), dtype=bool)
    visible = PRINTABLE[data]
    visible[1:] |= LETTER_LEAD[data[:-1]]
    start[1:] = BREAK[data[1:]] & visible[:-1]
    letter = LETTER[data]
    letter[1:] |= LATIN_LEAD[data[:-1]] & ~SIGN_ENDS[data[1:]]
    start[1:] |= PUNCTUATION[data[1:]] & letter[:-1]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


class ChunkStore:
    """Ids of chunks; ``encode`` gives the ids of a list of new chunks."""

    def __init__(self, encode: Callable[[list[str]], list], starts: Callable = chunk_starts,
                 max_chunks: int = MAX_CHUNKS):
        self.encode, self.starts, self.max_chunks = encode, starts, max_chunks
        self._clear()

    def _clear(self) -> None:
        self.slots = 1 << (2 * self.max_chunks).bit_length()
        self.hashes = np.zeros(self.slots, dtype=np.uint64)  # 0 is a free slot
        self.index = np.zeros(self.slots, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.start = np.zeros(1, dtype=np.int64)  # where each chunk's ids start; the end last

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or else the free one where its search ends."""
        slots = (hashes % np.uint64(self.slots)).astype(np.int64)
        held = self.hashes[slots]
        open_ = np.flatnonzero((held != hashes) & (held != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % self.slots
            held = self.hashes[slots[open_]]
            open_ = open_[(held != hashes[open_]) & (held != 0)]
        return slots

    def _add(self, hashes: np.ndarray, chunks: list[str]) -> None:
        """Store new chunks, each under its hash."""
        encoded = self.encode(chunks)
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        ends = self.start[-1] + np.cumsum(sizes)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.start[-1]:ends[-1]] = np.fromiter(
            chain.from_iterable(encoded), dtype=np.int32, count=int(sizes.sum()))
        number = np.arange(len(self.start) - 1, len(self.start) - 1 + len(chunks))
        self.start = np.concatenate([self.start, ends])
        while len(hashes):  # hashes that meet in one free slot take turns
            slots = self._find(hashes)
            self.hashes[slots], self.index[slots] = hashes, number
            lost = self.hashes[slots] != hashes
            hashes, number = hashes[lost], number[lost]

    def _places(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The stored chunk at every place, and where each text's chunks start (the end last)."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
        starts = self.starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = np.maximum(word_hashes(data, starts, ends), np.uint64(1))
        slots = self._find(hashes)
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            if len(self.start) > self.max_chunks:
                self._clear()
                new = np.arange(len(hashes))
            _, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            while len(self.start) + len(first) > self.slots // 2:  # one slice holds more than fit
                self.max_chunks *= 2
                self._clear()
                _, first = np.unique(hashes, return_index=True)
            raw = data.tobytes()
            self._add(hashes[first], [raw[a:b].decode("utf-8") for a, b in
                                      zip(starts[first].tolist(), ends[first].tolist())])
            slots = self._find(hashes)
        return self.index[slots], np.searchsorted(starts, offsets)

    def lengths(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text; null counts as empty."""
        places, bounds = self._places(column)
        return np.diff(np.concatenate([[0], np.cumsum(np.diff(self.start)[places])])[bounds])

    def flat_ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (the end last)."""
        places, bounds = self._places(column)
        sizes = np.diff(self.start)[places]
        before = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.start[places] - before[:-1], sizes)
        source += np.arange(len(source))
        return self.ids[source], before[bounds]


@functools.lru_cache(maxsize=1)
def tokenizer_chunks(path: str) -> ChunkStore:
    """The store of a ``tokenizers`` file, one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    return ChunkStore(encode)
