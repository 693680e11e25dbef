"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit of a 64-bit hash, set where more than half
of a text's word shingles have it set.  Texts that differ little have
fingerprints that differ in few bits.

Fingerprints are split into ``max_bits + 3`` blocks.  Two that differ in at
most ``max_bits`` bits agree on at least three blocks, so a join on every
choice of three blocks finds all such pairs, and the exact number of differing
bits decides.  Only different fingerprints are joined: copies, and texts that
happen to share a fingerprint, are one row there however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.buffers import WHITE_SPACE, slices, text_bytes, word_spans
from landfall.operators.components import connected_components
from landfall.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Blocks that close fingerprints share at least.
SHARED_BLOCKS = 3


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray,
                    size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of all texts in a row, and the number of each text's shingles."""
    data = np.frombuffer(data.tobytes().lower(), dtype=np.uint8)  # ASCII letters only
    starts, ends, counts = word_spans(data, offsets)
    lengths = ends - starts
    # The words again with one space between them, so that a shingle is one stretch of bytes.
    place = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
    joined[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = \
        data[~WHITE_SPACE[data]]
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(doc)) + np.repeat(
        np.cumsum(counts) - counts - np.cumsum(shingles) + shingles, shingles)
    last = first + np.minimum(size, counts[doc]) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip(place[first].tolist(), (place[last] + lengths[last]).tolist())
    return np.fromiter((digest(text[a:b], SEED) for a, b in spans), dtype=np.uint64,
                       count=len(doc)), shingles


def _majority_bits(hashes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The fingerprint of each text from its shingles' hashes."""
    result = np.zeros(len(shingles), dtype=np.uint64)
    some = shingles > 0
    if not some.any():
        return result
    first = (np.cumsum(shingles) - shingles)[some]
    half = shingles[some] // 2
    low = np.uint64((1 << 32) - 1)
    prints = np.zeros(len(first), dtype=np.uint64)
    for bit in range(32):  # bits ``bit`` and ``bit + 32`` are counted in one sum
        both = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64((1 << 32) + 1), first)
        prints |= ((both & low) > half).astype(np.uint64) << np.uint64(bit)
        prints |= ((both >> np.uint64(32)) > half).astype(np.uint64) << np.uint64(bit + 32)
    result[some] = prints
    return result


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash`` (the 64 bits as a long) of every row's whole text.

    Letters A-Z count as lower case.  A text with fewer words than a shingle
    is one shingle; one without words, or null, has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2_000_000):
            hashes = _shingle_hashes(*text_bytes(part.column("text")), shingle_words)
            yield pa.record_batch([part.column("doc_id"),
                                   pa.array(_majority_bits(*hashes).view(np.int64))],
                                  names=["doc_id", "simhash"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(compute, "doc_id long, simhash long")


def with_fingerprint(docs: DataFrame, name: str, text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with each text's fingerprint in the column ``name``."""
    docs = docs.drop(name)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col, 2_000_000):
            hashes = _shingle_hashes(*text_bytes(part.column(text_col)), shingle_words)
            yield pa.record_batch([*part.columns, pa.array(_majority_bits(*hashes).view(np.int64))],
                                  names=[*part.schema.names, name])

    return docs.mapInArrow(compute, T.StructType([*docs.schema.fields,
                                                  T.StructField(name, T.LongType())]))


def _masks(max_bits: int) -> list[int]:
    """Masks of every choice of blocks to agree on, as signed longs."""
    n = max_bits + SHARED_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b`` with a < b: pairs of the different longs in ``simhash`` within ``max_bits``."""
    masks = _masks(max_bits)
    keys = prints.select("simhash", F.posexplode(F.array(*[
        F.col("simhash").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "block"))
    left, right = keys.withColumnRenamed("simhash", "a"), keys.withColumnRenamed("simhash", "b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return left.join(right, ["choice", "block"]) \
        .where((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b").distinct()


def group_fingerprints(found: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """``found`` with ``first``, the smallest ``key`` reachable over close fingerprints.

    ``found`` holds ``key`` and ``simhash``.  It is read twice, so store it first.
    """
    classes = found.groupBy("simhash").agg(F.min(key).alias("first"))
    pairs = close_pairs(classes.select("simhash"), max_bits)
    links = connected_components(pairs, "a", "b")
    groups = classes.join(links, classes["simhash"] == links["node"], "left") \
        .select("simhash", "first", F.coalesce("component", "simhash").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("first"))
    # Stored, so that Spark can split the rows of a frequent fingerprint in the last join.
    labelled = groups.drop("first").join(smallest, "group").select("simhash", "first").checkpoint()
    return found.join(labelled, "simhash", "left").select(*found.columns, "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, simhash, component_id`` for every row.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Texts without words link with each other.  Rows
    that share an id are judged each by its own text.  A row without an id
    gets its group's smallest id, or null if no row of the group has one.
    """
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    return group_fingerprints(found, max_bits=max_bits).withColumnRenamed("first", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the first document of its group."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
