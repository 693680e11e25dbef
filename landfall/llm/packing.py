"""Training sequences of power-of-two lengths that never cross documents.

Each document's ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one for each binary digit of the rest.
Every piece is a sequence of its own, so nothing is padded and no attention
reaches into another document.  A training job reads one length bucket at a
time and fills its batches with the same number of tokens from any bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.buffers import slices
from landfall.llm.chunks import tokenizer_chunks
from landfall.sources.tables import read_table

MAX_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
#: Closes every document.
END_ID = 2

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def binary_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths of a document's pieces, longest first; ``longest`` is a power of two."""
    rest = tokens % longest
    digits = [1 << i for i in reversed(range(longest.bit_length() - 1)) if rest >> i & 1]
    return [longest] * (tokens // longest) + digits


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         max_length: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket``.

    ``tokenizer_path`` is a ``tokenizers`` file that drops white space.
    ``ids`` holds little-endian unsigned 32-bit ids, ``start`` counts the ids
    of the document before the piece, ``doc_tokens`` all of them with
    ``end_id``, and ``bucket`` is the binary logarithm of the length.  Each
    piece is alone in its sequence, at offset 0.

    A null or empty text is one piece that holds ``end_id`` alone.  Rows that
    repeat an id, or have none, are packed like any other.  Other columns are
    not read.  Sequence ids are unique within one run; store the result before
    it is used more than once.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = tokenizer_chunks(tokenizer_path)
        small = [binary_lengths(n, max_length) for n in range(max_length)]
        for part in slices(batches, "text"):
            ids, bounds = store.flat_ids(part.column("text"))
            ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
            tokens = np.diff(bounds) + 1
            lengths, counts = [], []
            for n in tokens.tolist():
                pieces = [max_length] * (n // max_length) + small[n % max_length]
                lengths.extend(pieces)
                counts.append(len(pieces))
            length = np.array(lengths, dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(length)])
            row = np.repeat(np.arange(len(tokens)), counts)
            start = ends[:-1] - (np.cumsum(tokens) - tokens)[row]
            packed = pa.Array.from_buffers(pa.binary(), len(length), [
                None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.record_batch([part.column("doc_id").take(pa.array(row)), pa.array(start),
                                   pa.array(length), packed, pa.array(tokens[row])],
                                  names=["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECES).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), F.log2("length").cast("int").alias("bucket"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, as a training job reads them."""
    pieces.write.partitionBy("bucket").parquet(path)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document went, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "bucket")
