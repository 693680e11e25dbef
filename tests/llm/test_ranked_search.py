import math
import re
from collections import Counter

import pytest

from landfall.llm import ranked_search
from tests.llm.rows import documents, odd_texts


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_documents(docs, items, k):
    """Every document scored for every item."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, words, sum(words.values())) for doc_id, words in held if words]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    holders = Counter(word for _, words, _ in held for word in words)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, words, n in held:
            length = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * words[t] // (1000 * words[t] + 8 * length))
                        for t in terms(text) if t in words)
            if score:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in
                   enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("tile, coordinates, block", [
    (2_000_000, 1 << 16, 2_000_000), (500, 64, 2_000_000), (100_000, 1 << 16, 600)])
def test_ranks_as_scoring_every_document(spark, sf0001, monkeypatch, tile, coordinates, block):
    monkeypatch.setattr(ranked_search, "TILE", tile)
    monkeypatch.setattr(ranked_search, "COORDINATES", coordinates)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    docs = odd_texts() + [(r["doc_id"] + 1000, r["text"]) for r in
                          spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs += [(5000 + i, docs[-1][1]) for i in range(15)]  # copies, whose scores tie
    items = [(r["item_id"], r["text"]) for r in
             spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()][:12]
    items += [(-1, None), (-2, ""), (-3, "... !"), (-4, "beta BETA Δέλτα mit unheard"),
              (-5, docs[-1][1]), (-6, "unheard")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.search(documents(spark, docs).repartition(5), table, k=7).collect()
    assert sorted(map(tuple, got)) == best_documents(docs, items, 7)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(None, "red fox"), (3, "red fox"), (3, "red fox"), (4, "blue"), (5, None)])
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (None, "blue")], "item_id long, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in ranked_search.search(docs, items).collect()]
    assert sorted(got, key=str) == [(1, 1, 3), (1, 2, 3), (1, 3, None), (None, 1, 4)]
    assert ranked_search.search(documents(spark, []), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
