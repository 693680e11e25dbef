"""Removal of word passages that stand earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window whose words also start earlier (in a document with a smaller id,
or earlier in the same document) is cut.  Windows are judged on the texts as
given, so the result does not depend on the order of the work.

Hashing every window of the corpus and sending it over the network is the
costly part, so it is done in two steps:

1. *Anchors.*  ``COVER`` is a difference cover of ``PERIOD``: for any two
   positions some shift below ``PERIOD`` takes both to positions that are in
   the cover modulo the period.  Two equal windows therefore share an aligned
   anchor of ``WINDOW - PERIOD + 1`` words that starts at a cover position in
   both.  Only anchors at cover positions (4 of 13) are compared.
2. *Extension.*  Only windows that hold an anchor found elsewhere can repeat.
   They alone are extended to full windows and compared.

Documents are dealt into slices of bounded size by a hash.  A slice sends
each different hash once per bucket of the hash space, as one packed row, and
gets one bit per hash back.  So a passage that stands in a third of all
documents costs one entry per slice, and no task ever holds all places of a
passage.  Buckets come from a second, independent hash and grow in number
with the corpus, which lengthens the effective hash as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.buffers import (
    text_bytes, window_hashes, without_words, word_hashes, word_spans)
from landfall.sources.tables import read_table

WINDOW = 20
PERIOD = 13
#: Residues whose differences give every value modulo ``PERIOD``.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

#: Characters of text in a slice, and hashes in a bucket, on average.
SLICE_CHARS = 4_000_000
BUCKET_HASHES = 500_000

HASH_FACTOR, BUCKET_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

ENTRIES = "bucket long, slice long, hashes binary, owners binary, ids binary"
ANSWERS = "slice long, bucket long, bits binary"


class _Slice:
    """The words of one slice's documents, in the order of their ids."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, order_col: str):
        keys = [(id_col, "ascending"), (order_col, "ascending")]
        self.table = table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_end"))
        ids = pc.fill_null(self.table[id_col].cast(pa.int64()), np.iinfo(np.int64).max)
        # What documents rank by: their id, and a hash of the text where ids are equal.
        self.ranks = np.stack([np.asarray(ids), np.asarray(self.table[order_col])])
        self.data, self.offsets = text_bytes(self.table[text_col])
        self.starts, self.ends, self.counts = word_spans(self.data, self.offsets)
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        first = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(self.words)) - np.repeat(first, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place  # words from here on

    def anchors(self) -> np.ndarray:
        """Word positions where an anchor starts."""
        in_cover = np.zeros(PERIOD, dtype=bool)
        in_cover[list(COVER)] = True
        return np.flatnonzero(in_cover[self.place % PERIOD] & (self.left >= ANCHOR))

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Word positions of windows that hold one of the repeated anchors."""
        marks = np.zeros(len(self.words) + 1, dtype=np.int32)
        marks[repeated + 1] = 1
        before = np.cumsum(marks)
        starts = np.flatnonzero(self.left >= WINDOW)
        return starts[before[starts + PERIOD] > before[starts]]


class _Entries:
    """The different hashes at some positions, grouped by bucket.

    ``first`` is each hash's earliest position in the slice, ``rank`` each
    position's hash.
    """

    def __init__(self, part: _Slice, positions: np.ndarray, size: int, buckets: int):
        hashes = window_hashes(part.words, size, HASH_FACTOR)[positions]
        bucket = (window_hashes(part.words, size, BUCKET_FACTOR)[positions]
                  % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((positions, hashes, bucket))
        hashes, bucket = hashes[order], bucket[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (bucket[1:] != bucket[:-1])
        self.positions, self.hashes, self.bucket = positions, hashes[new], bucket[new]
        self.first = positions[order[new]]
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.cumsum(new) - 1
        self.repeats = np.bincount(self.rank, minlength=len(self.hashes)) > 1
        self.bounds = np.searchsorted(self.bucket, np.arange(buckets + 1))

    def rows(self, number: int, part: _Slice | None = None) -> pa.Table:
        """One packed row per bucket; with ``part``, the documents of the first places too."""
        rows: list[tuple] = []
        for bucket in np.unique(self.bucket).tolist():
            a, b = self.bounds[bucket], self.bounds[bucket + 1]
            owners = ids = b""
            if part is not None:
                docs, inverse = np.unique(part.doc[self.first[a:b]], return_inverse=True)
                owners, ids = inverse.astype(np.int32).tobytes(), part.ranks[:, docs].tobytes()
            rows.append((bucket, number, self.hashes[a:b].tobytes(), owners, ids))
        names = ["bucket", "slice", "hashes", "owners", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns = list(zip(*rows)) or [()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def answered(self, answers: pa.Table) -> np.ndarray:
        """The answers' bits, one per different hash."""
        bits = np.zeros(len(self.hashes), dtype=bool)
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist()):
            a, b = self.bounds[bucket], self.bounds[bucket + 1]
            bits[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a)
        return bits


def _answer(table: pa.Table, earlier: bool) -> pa.Table:
    """For each hash of a bucket: does another slice hold it (with a smaller document id)?"""
    table = table.take(pc.sort_indices(table["slice"]))
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    hashes = np.concatenate(parts)
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    group = np.cumsum(new) - 1
    if earlier:
        ids, ties = np.concatenate(
            [np.frombuffer(i, np.int64).reshape(2, -1)[:, np.frombuffer(o, np.int32)] for i, o in
             zip(table["ids"].to_pylist(), table["owners"].to_pylist())], axis=1)[:, order]
        first = np.flatnonzero(new)
        least = np.minimum.reduceat(ids, first)[group]
        ties = np.where(ids == least, ties, np.iinfo(np.int64).max)
        found = (ids > least) | (ties > np.minimum.reduceat(ties, first)[group])
    else:
        found = np.bincount(group)[group] > 1
    bits = np.empty(len(order), dtype=bool)
    bits[order] = found
    ends = np.cumsum([len(p) for p in parts])
    packed = [np.packbits(bits[e - len(p):e]).tobytes() for p, e in zip(parts, ends)]
    return pa.table({"slice": table["slice"], "bucket": table["bucket"],
                     "bits": pa.array(packed, pa.binary())})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and two counts per document.

    All columns of ``docs`` stay; ``n_words`` and ``n_removed`` (long) are
    added, and replace columns of those names.  Texts without a repeated
    window come back unchanged; elsewhere a removed word goes together with
    the white space behind it.

    A null text stays null and has no words.  Documents without an id rank
    last.  Documents that share an id, or have none, rank by a hash of their
    text, and equal rows of one id in their given order, so the first of them
    stays whole.  An empty
    table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed")
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    n_slices = chars // SLICE_CHARS + 1
    # About one word in six characters, of which the cover takes its share.
    n_buckets = chars * len(COVER) // (6 * PERIOD * BUCKET_HASHES) + 1
    hidden, order = "_slice", "_order"
    while {hidden, order} & set(docs.columns):
        hidden, order = hidden + "_", order + "_"
    # By id and text, so that documents without an id, or with the same one, are spread too.
    dealt = docs.withColumn(order, F.xxhash64(text_col)).withColumn(
        hidden, F.pmod(F.xxhash64(F.col(id_col).cast("long"), order), F.lit(n_slices)))
    by_slice = dealt.groupBy(hidden)

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        part = _Slice(table, id_col, text_col, order)
        return _Entries(part, part.anchors(), ANCHOR, n_buckets).rows(key[0].as_py())

    def repeated_anchors(part: _Slice, answers: pa.Table) -> np.ndarray:
        entries = _Entries(part, part.anchors(), ANCHOR, n_buckets)
        return entries.positions[(entries.answered(answers) | entries.repeats)[entries.rank]]

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Slice(table, id_col, text_col, order)
        windows = part.candidates(repeated_anchors(part, answers))
        return _Entries(part, windows, WINDOW, n_buckets).rows(key[0].as_py(), part)

    def clean(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Slice(table, id_col, text_col, order)
        kinds = answers["step"].to_pylist()
        step = [answers.filter(pa.array([k == i for k in kinds], pa.bool_())) for i in (1, 2)]
        entries = _Entries(part, part.candidates(repeated_anchors(part, step[0])), WINDOW,
                           n_buckets)
        earlier = entries.answered(step[1])[entries.rank]
        earlier |= entries.positions != entries.first[entries.rank]
        cover = np.zeros(len(part.words) + 1, dtype=np.int64)
        hits = entries.positions[earlier]
        cover[hits] += 1
        cover[hits + WINDOW] -= 1
        removed = np.cumsum(cover)[:-1] > 0
        n_removed = np.bincount(part.doc[removed], minlength=len(part.counts))
        text = pc.if_else(pc.is_valid(part.table[text_col]), without_words(
            part.data, part.offsets, part.starts, part.counts, removed).cast(
            part.table.schema.field(text_col).type), None)
        out = part.table.set_column(part.table.schema.get_field_index(text_col), text_col, text)
        return out.drop_columns([hidden, order]).append_column("n_words", pa.array(part.counts)) \
            .append_column("n_removed", pa.array(n_removed))

    def ask(entries: DataFrame, earlier: bool) -> DataFrame:
        return entries.groupBy("bucket").applyInArrow(lambda t: _answer(t, earlier), ANSWERS)

    anchors = ask(by_slice.applyInArrow(send_anchors, ENTRIES), False)
    windows = ask(by_slice.cogroup(anchors.groupBy("slice")).applyInArrow(
        send_windows, ENTRIES), True)
    answers = anchors.withColumn("step", F.lit(1)).unionByName(
        windows.withColumn("step", F.lit(2)))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return by_slice.cogroup(answers.groupBy("slice")).applyInArrow(clean, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier passages, and a digest of the rest.

    The digest is the SHA-256 of the kept words joined by single spaces.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
