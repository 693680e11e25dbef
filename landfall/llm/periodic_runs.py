"""Word sequences that loop: runs in which a few words repeat over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends.  It counts from ``MIN_WORDS`` words
and ``MIN_REPEATS`` periods on.  Generated or scraped text that got stuck in a
loop shows up this way, however long the looping part is.

1. *Splitting.*  Every word of a run stands in it ``MIN_REPEATS`` times or
   more.  A word that is rarer within its segment can therefore be in no run,
   and splits the segment there.  The parts are counted anew, until no word
   is too rare.  Ordinary prose is used up after a few rounds.
2. *Lag scan.*  In what is left, the lag from each word to the next place where
   the same ``k`` words stand is taken, for ``k`` of 16, 32, 64 and so on.
   Inside a run of period ``q <= k`` that lag is ``q`` at every word, so a run is
   a stretch of equal lags.  Each ``k`` looks for periods over ``k / 2`` only, and
   only where half as many words were found to repeat before.  The work grows
   with the text's length times its logarithm, not with its square.

A document is judged on its own, so the texts are read once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.buffers import (
    keyed, slices, spread, text_bytes, without_words, word_hashes, word_spans)

MIN_WORDS = 24
MIN_REPEATS = 3
#: Words in the shortest windows whose lags are taken; periods up to this length share them.
FIRST_WINDOW = 16
#: Splitting only saves work, so a text that keeps splitting is scanned as it is after so many rounds.
MAX_ROUNDS = 50

LEFT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
RIGHT_FACTOR = np.uint64(0xD6E8FEB86659FD93)

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _split(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the segments in which every word is frequent."""
    settled = [(first[:0], sizes[:0])]
    for _ in range(MAX_ROUNDS):
        long = sizes >= MIN_WORDS
        first, sizes = first[long], sizes[long]
        if not len(first):
            break
        place, segment = spread(first, sizes)
        keys = keyed(words[place], segment)
        order = np.argsort(keys)
        edges = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0, [True]]))
        times = np.diff(edges)
        rare = np.empty(len(keys), dtype=bool)
        rare[order] = np.repeat(times < MIN_REPEATS, times)
        stable = np.bincount(segment[rare], minlength=len(first)) == 0
        settled.append((first[stable], sizes[stable]))
        # The next segments are the stretches between rare words.
        open_ = ~rare & ~stable[segment]
        edge = np.concatenate([[True], np.diff(segment) != 0])
        before = np.concatenate([[False], open_[:-1]])
        starts = np.flatnonzero(open_ & (edge | ~before))
        after = np.concatenate([open_[1:], [False]])
        ends = np.flatnonzero(open_ & (np.concatenate([edge[1:], [True]]) | ~after)) + 1
        first, sizes = place[starts], ends - starts
    settled.append((first, sizes))
    return np.concatenate([s[0] for s in settled]), np.concatenate([s[1] for s in settled])


def _scan(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of every run in the segments."""
    place, segment = spread(first, sizes)
    left = sizes[segment] - (place - first[segment])  # words from here to the segment's end
    found = [np.zeros((0, 3), dtype=np.int64)]
    hashes, size = words[place], 1
    repeated = np.arange(len(place))
    while len(repeated):
        # The hash of twice as many words, from those of its halves.
        hashes = hashes * LEFT_FACTOR + np.append(hashes[size:], hashes[:size]) * RIGHT_FACTOR
        hashes ^= hashes >> np.uint64(31)
        size *= 2
        if size < FIRST_WINDOW:
            continue
        shortest = 1 if size == FIRST_WINDOW else size // 2 + 1
        room = np.maximum(MIN_WORDS, MIN_REPEATS * shortest)
        whole = repeated[(left[repeated] >= size) & (sizes[segment[repeated]] >= room)]
        order = whole[np.argsort(hashes[whole], kind="stable")]
        here, there = order[:-1], order[1:]
        same = (hashes[here] == hashes[there]) & (segment[here] == segment[there])
        here, there = here[same], there[same]
        repeated = np.union1d(here, there)
        fits = (there - here >= shortest) & (there - here <= size)
        at = np.argsort(here[fits])
        here, lag = here[fits][at], (there - here)[fits][at]
        new = np.concatenate([[True], (np.diff(here) != 1) | (np.diff(lag) != 0)
                              | (np.diff(segment[here]) != 0)])[:len(here)]
        begin = np.flatnonzero(new)
        stop = np.append(begin[1:], len(here)) - 1 if len(begin) else begin
        length = here[stop] - here[begin] + size + lag[begin]
        runs = np.column_stack([place[here[begin]], length, lag[begin]])
        found.append(runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * lag[begin])])
    return np.concatenate(found)


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and period.

    ``words`` are the word hashes of all texts in a row, ``counts`` the number
    of each text's words.  Starts count over all texts; no run crosses two.
    """
    runs = _scan(words, *_split(words, np.cumsum(counts) - counts, counts))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, text``: the runs of every row's whole text, and the text without them.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and
    ``period``, in words, by start and period.  A word goes from the text, with
    the white space behind it, if any run holds it after its first period.

    Words are runs of characters other than ASCII white space.  A null text
    stays null and has no runs.  Each row is judged by its own text, also when
    ids repeat or are null.  Other columns are not read.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column = part.column("text")
            data, offsets = text_bytes(column)
            starts, ends, counts = word_spans(data, offsets)
            runs = find_runs(word_hashes(data, starts, ends), counts)
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            gone = np.cumsum(change)[:-1] > 0
            text = pc.if_else(pc.is_valid(column), without_words(
                data, offsets, starts, counts, gone).cast(column.type), None)
            first = np.cumsum(counts) - counts
            bounds = np.searchsorted(runs[:, 0], np.append(first, len(starts)))
            in_text = runs[:, 0] - np.repeat(first, np.diff(bounds))
            packed = pa.StructArray.from_arrays(
                [pa.array(in_text), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
            yield pa.record_batch(
                [part.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), packed), text],
                names=["doc_id", "runs", "text"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(compute, "doc_id long, runs array<struct<start:long,length:long,period:long>>, "
                             "text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its runs' number, the one with most repeats, and digests of runs and text.

    Most repeats means the greatest length per period; among equals the first
    run counts, then the one with the shorter period.  The text's digest is
    over the words that stay, joined by single spaces.
    """
    most = F.expr("""try_element_at(array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period > b.length * a.period THEN -1
        WHEN a.length * b.period < b.length * a.period THEN 1
        WHEN a.start <> b.start THEN CAST(sign(a.start - b.start) AS INT)
        ELSE CAST(sign(a.period - b.period) AS INT) END), 1)""")
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(words.cast("binary"), 256).alias("collapsed_sha256"))
