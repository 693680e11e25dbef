"""Exact nearest neighbours by tiled matrix products.

Queries and candidates are packed into tiles of ``TILE`` vectors.  Every query
tile meets every candidate tile in one cell of a grid: candidate tiles are dealt
over its rows and query tiles over its columns, so that each tile is copied only
to the cells of its own row or column.  One matrix product scores a pair of tiles, and only each query's best ``k`` of that tile are kept.
The lists are merged as a tree, ``FAN_IN`` at a time, so no task ever holds
more than a few tiles or lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.vectors import matrix, one_vector_per_id, usable
from landfall.sources.tables import read_table

TILE = 4096
FAN_IN = 32
#: Queries of a tile that are scored at once.
STRIP = 512
NEIGHBOURS = 20
SCALE = 64

#: Score of an empty place in a list.
NOTHING = np.iinfo(np.int64).min
#: Doubles hold integer scores below this exactly, with room to rank the columns of a tile.
EXACT = 2.0 ** 50


def _pack(rows: DataFrame, n_rows: int) -> DataFrame:
    """Tiles ``dim, tile, ids, vectors`` of whole numbers; the same in every attempt of a task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def tiles(final: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            sizes = np.asarray(table["dim"])
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
            held.clear()
            for a, b in zip(cuts, cuts[1:]):
                for i in range(a, b, TILE):
                    part = table.slice(i, min(TILE, b - i))
                    if b == len(sizes) and part.num_rows < TILE and not final:
                        held.extend(part.to_batches())
                        continue
                    ids = np.asarray(part["id"])
                    yield pa.record_batch(
                        [pa.array([int(sizes[a])]), pa.array(ids[:1]), pa.array([ids.tobytes()]),
                         pa.array([np.floor(SCALE * matrix(part["vector"])).tobytes()])],
                        names=["dim", "tile", "ids", "vectors"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TILE:
                yield from tiles(False)
        if sum(b.num_rows for b in held):
            yield from tiles(True)

    return rows.withColumn("dim", F.size("vector").cast("long")) \
        .repartition(n_rows // TILE + 1, "id").sortWithinPartitions("dim", "id") \
        .mapInArrow(pack, "dim long, tile long, ids binary, vectors binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores, equal ones by id; ``ids`` has one row or one per score row."""
    by_id = np.argsort(ids, axis=1, kind="stable")
    ids = np.take_along_axis(ids, by_id, axis=1)
    scores = np.take_along_axis(scores, np.broadcast_to(by_id, scores.shape), axis=1)
    order = np.argsort(~scores, axis=1, kind="stable")[:, :k]  # ~x falls as x rises
    ids = np.take_along_axis(np.broadcast_to(ids, scores.shape), order, axis=1)
    return np.take_along_axis(scores, order, axis=1), ids


def _tile_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` candidates of one tile, whose ids ascend, for each query."""
    n = len(ids)
    limit = queries.shape[1] * np.abs(queries).max() * np.abs(vectors).max()
    scores = np.full((len(queries), k), NOTHING)
    found = np.zeros((len(queries), k), dtype=np.int64)
    own = np.searchsorted(ids, query_ids)
    for a in range(0, len(queries), STRIP):
        strip = slice(a, a + STRIP)
        itself = np.flatnonzero(ids[np.minimum(own[strip], n - 1)] == query_ids[strip])
        if limit < EXACT:
            product = (queries[strip] @ vectors.T).astype(np.int64)
            ranked = product * n - np.arange(n)
            ranked[itself, own[strip][itself]] = NOTHING
            if n > k:
                top = np.argpartition(ranked, n - k, axis=1)[:, n - k:]
            else:
                top = np.broadcast_to(np.arange(n), product.shape)
            best = np.take_along_axis(product, top, axis=1)
            best[np.take_along_axis(ranked, top, axis=1) == NOTHING] = NOTHING
            chosen = ids[top]
        else:
            whole = [np.clip(x, -2.0 ** 62, 2.0 ** 62).astype(np.int64)
                     for x in (queries[strip], vectors.T)]
            best = whole[0] @ whole[1]
            best[itself, own[strip][itself]] = NOTHING
            best, chosen = _best(best, ids[None, :], k)
        scores[strip, :best.shape[1]] = best
        found[strip, :best.shape[1]] = chosen
    return scores, found


def _grid(n_tiles: int, n_asked: int, cells: int) -> tuple[int, int]:
    """Rows and columns of a grid of about ``cells`` cells that copies the fewest tiles.

    Candidate tiles are copied once per column, query tiles once per row.
    """
    n_rows = min(n_tiles, cells, max(1, round((cells * n_tiles / n_asked) ** 0.5)))
    return n_rows, min(n_asked, max(1, cells // n_rows))


def nearest(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows other than itself.

    Every component x counts as the whole number floor(64 x); the score is the
    inner product of these, and equal scores rank by the smaller id.

    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, take no part.  Only vectors of equal length are
    compared.  Of rows that share an id, the one with the smallest vector
    counts.  A query with fewer than ``k`` candidates gets all of them.  Sums
    beyond a long wrap around, as long arithmetic does.
    """

    def shaped(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return one_vector_per_id(named.where(usable(F.col("vector"))), "vector")

    candidates, asked = shaped(rows), shaped(queries)
    n_rows = candidates.count()
    n_tiles = n_rows // TILE + 1
    n_asked = asked.count()
    grid = _grid(n_tiles, n_asked // TILE + 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(tile: str, n: int) -> Column:
        return F.pmod(F.xxhash64(tile), F.lit(n))

    def copied(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = _pack(candidates, n_rows).select("*", dealt("tile", grid[0]).alias("row"), copied(grid[1]).alias("column"))
    right = _pack(asked, n_asked).select(
        F.col("dim"), F.col("tile").alias("asked"), F.col("ids").alias("asked_ids"),
        F.col("vectors").alias("asked_vectors"),
        dealt("tile", grid[1]).alias("column"), copied(grid[0]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, wanted = (np.frombuffer(row[c], np.int64) for c in ("ids", "asked_ids"))
                vectors, query = (np.frombuffer(row[c]).reshape(-1, row["dim"])
                                  for c in ("vectors", "asked_vectors"))
                scores, found = _tile_best(query, wanted, vectors, ids, k)
                yield pa.record_batch(
                    [pa.array([row[c]]) for c in ("dim", "asked", "asked_ids", "tile")]
                    + [pa.array([scores.tobytes()]), pa.array([found.tobytes()])], names=names)

    def merge(table: pa.Table) -> pa.Table:
        scores, found = (np.concatenate([np.frombuffer(x, np.int64).reshape(-1, k)
                                         for x in table[c].to_pylist()], axis=1)
                         for c in ("scores", "found"))
        best, ids = _best(scores, found, k)
        return table.slice(0, 1).select(names[:4]) \
            .append_column("scores", pa.array([best.tobytes()])) \
            .append_column("found", pa.array([ids.tobytes()]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, scores, found in zip(*(batch.column(c).to_pylist()
                                            for c in ("asked_ids", "scores", "found"))):
                scores = np.frombuffer(scores, np.int64)
                real = scores != NOTHING
                query = np.repeat(np.frombuffer(ids, np.int64), k)
                rank = np.tile(np.arange(1, k + 1, dtype=np.int32), len(query) // k)
                yield pa.record_batch(
                    [pa.array(x[real]) for x in (query, rank, np.frombuffer(found, np.int64), scores)],
                    names=["query_id", "rank", "vec_id", "score"])

    names = ["dim", "asked", "asked_ids", "tile", "scores", "found"]
    kinds = "dim long, asked long, asked_ids binary, tile long, scores binary, found binary"
    lists = left.join(right, ["row", "column", "dim"]).mapInArrow(score, kinds)
    while True:
        n_tiles = -(-n_tiles // FAN_IN)
        lists = lists.groupBy("dim", "asked", F.pmod(F.xxhash64("tile"), F.lit(n_tiles))) \
            .applyInArrow(merge, kinds)
        if n_tiles == 1:
            return lists.mapInArrow(unpack, "query_id long, rank int, vec_id long, score long")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 20 neighbours of every twentieth embedding, among all embeddings."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
