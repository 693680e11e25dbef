"""Near-duplicate vectors found by sorted projection passes.

In each pass a vector's key is a row of sign bits, one per random direction,
and the vectors of a label are ordered by it.  Vectors at a small angle share
most bits, so they mostly stand close together, and each is compared exactly
with the next ``REACH`` in the order.  A pair that one pass keeps apart is close
in another, and the links of all passes are united into groups.

Passes are added, some at a time, until they join no further groups, so their
number follows the data: a label smaller than the reach is settled by its first
pass, and a large, dense one takes more.  Then all pairs within each group are
compared, block by block, so that every link inside a group is counted.

Pairs are never listed: a task sends, for every vector that links, one vector
that its links lead to.  Equal vectors are compared as one that counts for all
of them.  ``every_pair`` compares all pairs of a label instead, which misses
none and takes work that grows with the square of the label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.vectors import matrix, one_vector_per_id, usable
from landfall.operators.components import connected_components
from landfall.operators.numbering import with_row_number
from landfall.session import shared_dir
from landfall.sources.tables import read_table

MIN_COSINE = 0.98
#: Passes added at a time, random directions in each, and neighbours compared after each vector.
PASSES = 3
BITS = 48
REACH = 1024
#: Vectors in a tile of a pass, without the next tile's first ones that it also reads.
TILE = 8 * REACH
#: Vectors of up to ``DIMS`` components in a block; of longer ones it holds fewer.
BLOCK = 32_768
DIMS = 64
STRIP = 128


def _units(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    vectors = matrix(column)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    return vectors


def _compare(vectors: np.ndarray, copies: np.ndarray, min_cosine: float, border: int | None = None,
             own: int | None = None, reach: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's number of links, and the first vector that links connect it with.

    With a ``border``, only pairs with one vector on either side of it count.
    With ``own`` and ``reach``, the first ``own`` vectors are compared with as many
    after them at least.
    """
    links, first = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    end = own or border or len(vectors)
    for a in range(0, end, STRIP):
        start = a if border is None else border
        stop = a + STRIP + reach if reach else len(vectors)
        i, j = np.nonzero(vectors[a:min(a + STRIP, end)] @ vectors[start:stop].T >= min_cosine)
        i, j = i + a, j + start
        later = j > i
        i, j = i[later], j[later]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        i, j = first[i], first[j]
        apart = i != j
        i, j = i[apart], j[apart]
        while len(i):
            before = first.copy()
            np.minimum.at(first, i, before[j])
            np.minimum.at(first, j, before[i])
            first = first[first]
            if (first == before).all():
                break
    return links, first


def _keys(rows: DataFrame, passes: range) -> DataFrame:
    """``id, label, dim, pass, key``: each vector's sign bits in some passes."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch.column("dim"))
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                vectors = _units(part.column("vector"))
                for number in passes:
                    directions = np.random.default_rng([number, dim]).standard_normal((dim, BITS))
                    keys = (vectors @ directions > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.record_batch(
                        [part.column(c) for c in ("id", "label", "dim")]
                        + [pa.array(np.full(len(keys), number)), pa.array(keys)],
                        names=["id", "label", "dim", "pass", "key"])

    return rows.mapInArrow(project, "id long, label string, dim long, pass long, key long")


def _tile_links(table: pa.Table, end: int, min_cosine: float, reach: int) -> pa.Table:
    """``id, to``: links of a tile's vectors, those before place ``end``, to the next ones."""
    table = table.sort_by("place")
    own = int(np.searchsorted(np.asarray(table["place"]), end))
    labels = np.asarray(table["label"].combine_chunks().dictionary_encode().indices)
    new = np.flatnonzero((np.diff(labels) != 0) | (np.diff(np.asarray(table["dim"])) != 0)) + 1
    ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
    to = ids.copy()
    for a, b in zip([0, *new], [*new, len(ids)]):
        if a < own:
            _, first = _compare(_units(table["vector"].slice(a, b - a)), copies[a:b], min_cosine,
                                own=min(b, own) - a, reach=reach)
            to[a:b] = ids[a:b][first]
    some = to != ids
    return pa.table({"id": ids[some], "to": to[some]})


def _pass_links(rows: DataFrame, passes: range, min_cosine: float, reach: int, tile: int) -> DataFrame:
    """``id, to``: links that some passes find."""
    placed = with_row_number(_keys(rows, passes), ["pass", "label", "dim", "key", "id"], "place")
    number = F.floor(F.col("place") / tile)
    tiles = F.when((F.col("place") % tile < reach + STRIP) & (number > 0), F.array(number - 1, number)) \
        .otherwise(F.array(number))
    dealt = rows.join(placed.select("id", "pass", "place", F.explode(tiles).alias("tile")), "id")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _tile_links(table, (key[1].as_py() + 1) * tile, min_cosine, reach)

    return dealt.groupBy("pass", "tile").applyInArrow(compare, "id long, to long")


def _groups(rows: DataFrame, min_cosine: float, reach: int, tile: int) -> DataFrame:
    """``id, component`` of every vector that links, by passes until one round joins nothing."""
    groups = rows.select("id", F.col("id").alias("component")).limit(0)
    done = 0
    while True:
        links = _pass_links(rows, range(done, done + PASSES), min_cosine, reach, tile).checkpoint()
        ends = groups.select(F.col("id").alias("to"), F.col("component").alias("other"))
        apart = links.join(groups, "id", "left").join(ends, "to", "left") \
            .where(F.coalesce("component", "id") != F.coalesce("other", "to"))
        if apart.isEmpty():
            return groups
        known = groups.select("id", F.col("component").alias("to"))
        groups = connected_components(links.unionByName(known), "id", "to") \
            .withColumnRenamed("node", "id").checkpoint()
        done += PASSES


def _block_links(table: pa.Table, min_cosine: float) -> pa.Table:
    """``id, n, to``: links between two blocks of a label, or within one block of some labels."""
    across = table["low"][0] != table["high"][0]
    block, dims = np.asarray(table["block"]), np.asarray(table["dim"])
    labels = np.asarray(table["label"].combine_chunks().dictionary_encode().indices)
    order = np.lexsort((block, dims, labels))
    table, block, dims, labels = table.take(pa.array(order)), block[order], dims[order], labels[order]
    ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
    links, to = np.zeros(len(ids), dtype=np.int64), ids.copy()
    new = np.flatnonzero((np.diff(labels) != 0) | (np.diff(dims) != 0)) + 1
    for a, b in zip([0, *new], [*new, len(ids)]):
        border = int((block[a:b] == table["low"][0].as_py()).sum()) if across else None
        links[a:b], first = _compare(_units(table["vector"].slice(a, b - a)), copies[a:b],
                                     min_cosine, border)
        to[a:b] = ids[a:b][first]
    some = links > 0
    return pa.table({"id": ids[some], "n": links[some], "to": to[some]})


def _links(rows: DataFrame, min_cosine: float, block: int) -> DataFrame:
    """``id, n, to``: links of ``id, label, dim, vector, copies``, counted once per pair of blocks."""
    load = F.col("size") * F.greatest("dim", F.lit(DIMS)) / (DIMS * block)
    sizes = rows.groupBy("label", "dim").agg(F.count(F.lit(1)).alias("size")) \
        .withColumn("blocks", F.ceil(load))
    tasks = int(sizes.where("blocks = 1").agg(F.sum(load)).first()[0] or 0) + 1
    name = F.xxhash64("label", "dim")
    dealt = rows.join(sizes, ["label", "dim"]) \
        .withColumn("part", F.when(F.col("blocks") > 1, name).otherwise(F.pmod(name, F.lit(tasks)))) \
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return dealt.groupBy(F.col("blocks") > 1, "part", "low", "high") \
        .applyInArrow(lambda table: _block_links(table, min_cosine), "id long, n long, to long")


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = MIN_COSINE, reach: int = REACH,
                    tile: int = TILE, block: int = BLOCK, every_pair: bool = False) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors of equal label link when their cosine is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks the one vector of
    each group that has it.

    Vectors without a label or id, and those that are null, empty, zero or
    hold null or non-finite components, link with nothing; so do vectors of
    different length.  Of rows that share an id, the smallest label and vector
    is compared and all of them get its result.
    """
    shared_dir(df.sparkSession)
    named = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                      F.col(label_col).cast("string").alias("label"))
    nonzero = F.exists("vector", lambda x: x != 0)
    single = one_vector_per_id(named.where(F.col("label").isNotNull() & usable(F.col("vector"))
                                           & nonzero), "label", "vector")
    rows = single.groupBy("label", "vector") \
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")) \
        .withColumn("dim", F.size("vector").cast("long")).checkpoint()
    repeated = rows.where("copies > 1").select("label", "vector", F.col("id").alias("first"), "copies")
    # Both joins that bring copies back read checkpoints, so that the planner can split a hot one.
    firsts = single.join(repeated, ["label", "vector"]).select("id", "first", "copies")

    compared = rows
    if not every_pair:
        components = _groups(rows, min_cosine, reach, tile)
        compared = rows.drop("label").join(components, "id") \
            .withColumn("label", F.col("component").cast("string")).drop("component")
    links = _links(compared, min_cosine, block).checkpoint()
    if every_pair:
        components = connected_components(links, "id", "to").withColumnRenamed("node", "id")
    found = links.groupBy("id").agg(F.sum("n").alias("n")).join(components, "id") \
        .select(F.col("id").alias("first"), "n", "component").checkpoint()
    component = F.coalesce("component", "first")
    return named.select("id").join(firsts, "id", "left") \
        .withColumn("first", F.coalesce("first", "id")).join(found, "first", "left") \
        .select(F.col("id").alias("vec_id"),
                (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                component.alias("component_id"),
                F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
