"""SimHash and vector links against all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import types as T

from landfall.llm import simhash, topk, vector_duplicates
from tests.llm.rows import documents, odd_texts

VECTORS = T.StructType([T.StructField("vec_id", T.LongType()),
                        T.StructField("embedding", T.ArrayType(T.FloatType())),
                        T.StructField("label", T.IntegerType()), T.StructField("n", T.LongType())])


def groups(ids, linked):
    """The smallest id reachable from each id."""
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    rng = random.Random(2)
    rows = odd_texts()
    base = [str(rng.randrange(500)) for _ in range(400)]
    for i in range(40):  # near copies of one text
        words = list(base)
        words[rng.randrange(400)] = "new"
        rows.append((1000 + i, " ".join(words)))
    prints = {i: fingerprint(t) for i, t in rows}
    linked = [(a, b) for a in prints for b in prints
              if a < b and (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS]
    want = groups(prints, linked)
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["simhash"] % 2 ** 64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(set(want.values())) < len(want) - 20
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_blocks_find_every_close_pair(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(20)}
    values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in values}
    frame = spark.createDataFrame([(v,) for v in values], "simhash long")
    got = {(r["a"], r["b"]) for r in simhash.close_pairs(frame).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}


def vectors(spark, seed=4):
    """Clusters of near copies among random vectors, with rows that can't be compared."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(12):
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * 0.06).tolist() for _ in range(5 * i)]
    rows += [rows[0], rows[0], [0.0] * 16, None, [], [1.0, None], [float("nan")] * 16,
             [float("inf")] * 16, [3e38] * 16, [1.0, 2.0], [1.0, 2.0]]
    ids = rng.permutation(len(rows)).tolist()
    table = [(i, v, (None, 1, 2)[min(k % 7, 2)], 0) for k, (i, v) in enumerate(zip(ids, rows))]
    return spark.createDataFrame(table, VECTORS)


def test_vector_links_equal_all_pairs(spark):
    frame = vectors(spark)
    rows = {r["vec_id"]: r for r in frame.collect()}
    units = {}
    for i, r in rows.items():
        v = r["embedding"]
        if r["label"] is not None and v and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v) / max(v)
            units[i] = v / np.linalg.norm(v)
    linked = [(a, b) for a in units for b in units if a < b and len(units[a]) == len(units[b])
              and rows[a]["label"] == rows[b]["label"] and units[a] @ units[b] >= 0.98]
    want = groups(rows, linked)
    for options in ({}, {"every_pair": True}, {"every_pair": True, "block": 20},
                    {"reach": 20, "tile": 200, "block": 20}):  # the largest groups exceed a block
        got = {r["vec_id"]: r
               for r in vector_duplicates.near_duplicates(frame, **options).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == want
        assert {i: r["n_links"] for i, r in got.items()} == {
            i: sum(i in pair for pair in linked) for i in rows}
        assert all(r["kept"] == (i == want[i]) for i, r in got.items())
    assert vector_duplicates.near_duplicates(frame.limit(0)).count() == 0


def dense_groups(spark, size, noise=0.05, n=3000, seed=5):
    """Vectors of one label at an average cosine of 0.9, of which 300 groups are near copies.

    Also the groups: ``size`` consecutive ids from each multiple of it on.
    """
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, 64)) / 8 + 3 * np.eye(64)[0]
    for a in range(0, 300 * size, size):
        rows[a + 1:a + size] = rows[a] + rng.standard_normal((size - 1, 64)) * noise
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    assert near.sum() == n + 300 * size * (size - 1)
    return spark.createDataFrame([(i, v, 1, 0) for i, v in enumerate(rows.tolist())], VECTORS)


def test_no_pair_of_a_dense_label_is_missed_when_all_are_compared(spark):
    got = vector_duplicates.near_duplicates(dense_groups(spark, 2), every_pair=True, block=100).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == {
        i: i - i % 2 if i < 600 else i for i in range(3000)}


def test_passes_are_added_until_hardly_a_pair_of_a_dense_label_is_missed(spark):
    got = vector_duplicates.near_duplicates(dense_groups(spark, 3, 0.04), reach=150, tile=600).collect()
    links = {r["vec_id"]: r["n_links"] for r in got}
    assert all(links[i] == 0 for i in range(900, 3000))
    assert sum(links.values()) >= 0.98 * 2 * 900
    # Links inside a group are counted in full, whichever passes found them.
    groups = {r["component_id"] for r in got if r["vec_id"] < 900 and r["n_links"]}
    whole = {r["component_id"] for r in got if r["n_links"] == 2}
    assert len(groups & whole) >= 0.97 * len(groups)


def test_nearest_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "TILE", 16)
    monkeypatch.setattr(topk, "FAN_IN", 2)
    frame = vectors(spark)
    whole = {}
    for r in frame.collect():
        v = r["embedding"]
        if v and None not in v and np.isfinite(v).all():
            whole[r["vec_id"]] = [int(np.floor(64.0 * x)) for x in v]
    got = {}
    for r in topk.nearest(frame, frame.where("vec_id % 5 = 0"), k=7).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    huge = next(i for i, v in whole.items() if max(v) > 2 ** 60)  # its scores exceed a long
    for query in (i for i in whole if i % 5 == 0 and i != huge):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items()
                      if i not in (query, huge) and len(v) == len(whole[query]))
        found = [x for _, x in sorted(got.get(query, {}).items()) if x[0] != huge]
        assert found == [(i, -s) for s, i in best[:len(found)]] and len(found) >= min(6, len(best))
    assert topk.nearest(frame.limit(0), frame.limit(0)).count() == 0
