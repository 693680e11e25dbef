"""Ranked search for words: the best documents for each item of a query set.

A term's part in a document's score grows with how often it stands there, and
falls with the document's length and with how many documents hold the term.

1. *Statistics.*  One pass counts the documents, their terms, and the
   documents that hold each term of the queries.
2. *Sketches.*  A second pass folds every document into a short array: each
   term is hashed to a coordinate, which keeps the greatest impact of its
   terms.  A query looks up its terms' coordinates, and their weighted sum is
   at least the document's score, as a coordinate can only be too high.
3. *Rescoring.*  Each query takes the documents by falling bound and scores
   them exactly, until the next bound is below its ``k``-th best score.  That
   score is carried along all texts of a task, so most documents are never
   scored.  The tasks' lists are merged in two steps.

Queries are taken in blocks of bounded size, each with its own two passes.  The
documents are never shuffled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.buffers import keyed, slices, spread, text_bytes, word_hashes, word_spans
from landfall.sources.tables import read_table

BEST = 10
#: Characters of the queries that are searched for together.
BLOCK_CHARS = 2_000_000
COORDINATES = 1 << 16
#: Numbers in the table of looked-up impacts (query terms times documents).
TILE = 2_000_000
#: Lists of one query that are merged before the last step.
MERGES = 64

#: Bytes between terms: ASCII other than letters and digits.
BETWEEN_TERMS = np.zeros(256, dtype=bool)
BETWEEN_TERMS[:0x80] = [not chr(i).isalnum() for i in range(0x80)]
#: The id that stands for none; it ranks last.
NO_ID = np.iinfo(np.int64).max

FOUND = "item int, item_id long, doc_id long, score long"


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' terms in a row, and how many each text has."""
    data, offsets = text_bytes(column)
    data = np.frombuffer(data.tobytes().lower(), dtype=np.uint8)  # ASCII letters only
    starts, ends, counts = word_spans(data, offsets, BETWEEN_TERMS)
    return word_hashes(data, starts, ends), counts


def _coordinates(hashes: np.ndarray, width: int) -> np.ndarray:
    return (hashes % np.uint64(width)).astype(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different key, by key, and how often it occurs."""
    order = np.argsort(keys)
    edges = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])[:len(keys)])
    return order[edges], np.diff(np.append(edges, len(keys)))


class _Queries:
    """A block of items as one list of their different terms, item by item."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        hashes, counts = _terms(pa.array(texts, pa.string()))
        item = np.repeat(np.arange(len(counts)), counts)
        place, self.times = _distinct(keyed(hashes, item))
        order = np.argsort(item[place], kind="stable")
        self.ids, self.times = ids, self.times[order]
        self.term, self.item = hashes[place[order]], item[place[order]]
        self.vocabulary = np.unique(hashes)

    def weigh(self, holders: np.ndarray, n_docs: int, n_terms: int) -> None:
        """Give terms their weights; ``holders`` of the vocabulary, in its order, hold each."""
        self.n_docs, self.n_terms = n_docs, n_terms
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) if n else 0
                            for n in holders.tolist()], dtype=np.int64)
        weight = self.times * weights[np.searchsorted(self.vocabulary, self.term)]
        some = weight > 0
        self.term, self.weight = self.term[some], weight[some]
        # Items without a weighty term find nothing; the others are numbered anew.
        self.items, self.first, self.sizes = np.unique(self.item[some], return_index=True,
                                                       return_counts=True)
        coordinates, self.column = np.unique(_coordinates(self.term, COORDINATES),
                                             return_inverse=True)
        self.width = len(coordinates)
        self.columns = np.full(COORDINATES, -1, dtype=np.int32)
        self.columns[coordinates] = np.arange(self.width)


class _Best:
    """The best documents of each item so far, and the score that a further one must reach."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.item = self.doc_id = self.score = np.zeros(0, dtype=np.int64)

    def add(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[item]
        item, doc_id, score = (np.concatenate([old, new[good]]) for old, new in (
            (self.item, item), (self.doc_id, doc_id), (self.score, score)))
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.item, self.doc_id, self.score = item[rank < self.k], doc_id[kept], score[kept]
        full = rank == self.k - 1
        self.least[item[full]] = score[order[full]]


def _search(queries: _Queries, best: _Best, hashes: np.ndarray, counts: np.ndarray,
            ids: np.ndarray) -> None:
    """Add the documents of one tile to the items' best."""
    length = 25 + 75 * counts * queries.n_docs // queries.n_terms
    column = queries.columns[_coordinates(hashes, len(queries.columns))]
    used = np.flatnonzero(column >= 0)
    doc = np.repeat(np.arange(len(counts)), counts)[used]
    keys = keyed(hashes[used], doc)
    place, times = _distinct(keys)
    keys, doc, column = keys[place], doc[place], column[used][place]
    impact = 10**9 * times // (1000 * times + 8 * length[doc])

    sketches = np.zeros(queries.width * len(counts), dtype=np.int64)
    np.maximum.at(sketches, column.astype(np.int64) * len(counts) + doc, impact)
    looked_up = sketches.reshape(queries.width, len(counts))[queries.column]
    looked_up *= queries.weight[:, None]
    bounds = np.add.reduceat(looked_up, queries.first, axis=0)

    def exact(item: np.ndarray, doc: np.ndarray) -> np.ndarray:
        entry, pair = spread(queries.first[item], queries.sizes[item])
        wanted = keyed(queries.term[entry], doc[pair])
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        parts = np.where(keys[at] == wanted, impact[at] * queries.weight[entry], 0)
        return np.add.reduceat(parts, np.cumsum(queries.sizes[item]) - queries.sizes[item])

    item, doc = np.nonzero(bounds >= best.least[:, None])
    bound = bounds[item, doc]
    order = np.lexsort((-bound, item))
    item, doc, bound = item[order], doc[order], bound[order]
    rank, turn = np.arange(len(item)) - np.searchsorted(item, item), best.k
    while len(item):
        now = rank < turn
        if now.any():
            best.add(item[now], ids[doc[now]], exact(item[now], doc[now]))
        later = ~now & (bound >= best.least[item])
        item, doc, bound, rank = item[later], doc[later], bound[later], rank[later]
        turn *= 2


def _count(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The documents that hold each term, the documents with a term, and all terms."""
    known = np.zeros(COORDINATES, dtype=bool)
    known[_coordinates(vocabulary, len(known))] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for part in slices(batches, "text"):
            hashes, counts = _terms(part.column("text"))
            totals[-2:] += (counts > 0).sum(), len(hashes)
            some = np.flatnonzero(known[_coordinates(hashes, len(known))])
            at = np.minimum(np.searchsorted(vocabulary, hashes[some]), len(vocabulary) - 1)
            hit = vocabulary[at] == hashes[some]
            doc = np.repeat(np.arange(len(counts)), counts)[some[hit]]
            held = np.unique(at[hit] * len(counts) + doc) // max(len(counts), 1)
            totals[:-2] += np.bincount(held, minlength=len(vocabulary))
        some = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(some), pa.array(totals[some])], names=["term", "n"])

    # One row per term of the block at most.
    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term") \
        .agg(F.sum("n")).collect()
    totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for term, n in rows:
        totals[term] = n
    return totals[:-2], int(totals[-2]), int(totals[-1])


def _search_block(docs: DataFrame, queries: _Queries, k: int) -> DataFrame:
    rows = max(1, TILE // max(1, len(queries.term)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.items), k)
        for part in slices(batches, "text") if len(queries.term) else ():
            hashes, counts = _terms(part.column("text"))
            ids = np.asarray(pc.fill_null(part.column("doc_id"), NO_ID))
            ends = np.concatenate([[0], np.cumsum(counts)])
            for a in range(0, len(counts), rows):
                b = min(a + rows, len(counts))
                if ends[b] > ends[a]:
                    _search(queries, best, hashes[ends[a]:ends[b]], counts[a:b], ids[a:b])
        item = queries.items[best.item]
        yield pa.record_batch([
            pa.array(item, pa.int32()), pa.array([queries.ids[i] for i in item], pa.int64()),
            pa.array(best.doc_id, mask=best.doc_id == NO_ID), pa.array(best.score)],
            names=["item", "item_id", "doc_id", "score"])

    found = docs.mapInArrow(search, FOUND).withColumn("merge", F.spark_partition_id() % MERGES)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item", "merge"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id",
           text_col: str = "text", item_id_col: str = "item_id",
           item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents, the best first.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII;
    ASCII capitals count as small letters.  Only scores above 0 count, and
    equal scores rank by smaller document id, null last.

    Items without a term, such as null or empty texts, find nothing.  Items
    equal in id and text are one; different texts under one id are ranked
    separately.  Rows of ``docs`` that repeat an id are ranked row by row.
    Null texts have no terms.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id_col).cast("long").alias("item_id"),
                         F.col(item_text_col).alias("text")).where("text <> ''").distinct()
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    parts = []
    for block in range(blocks):
        # A block is bounded by BLOCK_CHARS, on average, or one longer item.
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = _Queries([r["item_id"] for r in rows], [r["text"] for r in rows])
        if len(queries.term):
            queries.weigh(*_count(texts, queries.vocabulary))
            parts.append(_search_block(texts, queries, k))
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, parts or [none])


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"),
                  read_table(spark, tables_dir, "benchmark"))
