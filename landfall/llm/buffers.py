"""Text columns as numpy arrays, for tasks that work on Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Batches are cut into slices of bounded size first,
so a task's memory does not depend on how long the texts are (one text is
never cut).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Words up to this many bytes are hashed together; longer ones one by one.
SHORT_WORD = 64
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
LENGTH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
OWNER_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``column`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words of each text.

    ``between`` marks the bytes that stand between words.
    """
    if not len(data):
        return (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64),
                np.zeros(len(offsets) - 1, dtype=np.int64))
    white = between[data]
    edge = np.empty(len(data), dtype=bool)
    edge[0], edge[1:] = True, white[:-1]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge & ~white)
    edge[-1], edge[:-1] = True, white[1:]
    edge[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(edge & ~white) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    lengths = ends - starts
    hashes = np.zeros(len(lengths), dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))  # from every byte
    for done in range(0, SHORT_WORD, 8):
        some = np.flatnonzero(lengths > done) if done else slice(None)
        rest = np.minimum(lengths[some] - done, 8)
        if not len(rest):
            break
        state = (hashes[some] ^ (eight[starts[some] + done] & LOW_BYTES[rest])) * MULTIPLIER
        hashes[some] = state ^ (state >> np.uint64(32))
    # Mixed in apart from the bytes, so that words that differ only in a NUL at the end differ.
    hashes += lengths.astype(np.uint64) * LENGTH_FACTOR
    hashes *= MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    for i in np.flatnonzero(lengths > SHORT_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return hashes


def window_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the run's first word."""
    n = max(0, len(words) - size + 1)
    state = np.zeros(n, dtype=np.uint64)
    for i in range(size if n else 0):
        state *= np.uint64(factor)
        state += words[i:i + n]
    state ^= state >> np.uint64(29)
    return state


def keyed(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for the same owner, such as a text's number."""
    return hashes ^ ((owner.astype(np.uint64) + np.uint64(1)) * OWNER_FACTOR)


def spread(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges that start at ``first``, and the range that each belongs to."""
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes), owner


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks each text has; ``offsets`` are where the texts start, the end last."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def without_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                  gone: np.ndarray) -> pa.LargeStringArray:
    """The texts without the words marked in ``gone`` and the white space behind each of them."""
    last = np.zeros(len(starts), dtype=bool)
    last[(np.cumsum(counts) - 1)[counts > 0]] = True
    until = np.append(starts[1:], len(data))
    until[last] = offsets[1:][counts > 0]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, until[gone], -1)
    keep = np.cumsum(change, dtype=np.int8)[:-1] == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(kept),
                                            pa.py_buffer(data[keep]))
