import re

import pytest

from landfall.llm import passages
from tests.llm.rows import documents, odd_texts


def kept_words(rows):
    """Words left of each text when every later copy of a window is cut."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - passages.WINDOW + 1):
            window = tuple(words[i:i + passages.WINDOW])
            if window in seen:
                gone[i:i + passages.WINDOW] = [True] * passages.WINDOW
            seen.add(window)
        result[doc_id] = [w for w, g in zip(words, gone) if not g], len(words)
    return result


@pytest.mark.parametrize("slice_chars, bucket_hashes", [(8_000_000, 1_000_000), (20_000, 500)])
def test_cuts_exactly_the_later_copies(spark, monkeypatch, slice_chars, bucket_hashes):
    monkeypatch.setattr(passages, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(passages, "BUCKET_HASHES", bucket_hashes)
    rows = odd_texts()
    docs = documents(spark, rows)
    result = passages.remove_repeats(docs)
    assert sorted(result.columns) == sorted([*docs.columns, "n_removed"])
    want, texts = kept_words(rows), dict(rows)
    got = {r["doc_id"]: r for r in result.collect()}
    assert len(got) == len(rows)
    for doc_id, (words, total) in want.items():
        row = got[doc_id]
        assert re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") == words
        assert (row["n_words"], row["n_removed"]) == (total, total - len(words))
        if total == len(words):
            assert row["text"] == texts[doc_id]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(25)))
    rows = [(1, text), (1, text), (None, text)]
    got = passages.remove_repeats(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 25), (1, 0), (1, 25)]
    assert passages.remove_repeats(documents(spark, [])).count() == 0


def test_a_passage_stays_once_among_documents_without_or_with_one_id(spark, monkeypatch):
    monkeypatch.setattr(passages, "SLICE_CHARS", 400)
    passage = " ".join(f"w{i}" for i in range(20))
    for doc_id in (None, 5):
        rows = [(doc_id, f"own{i} {passage}") for i in range(60)]
        removed = [r["n_removed"] for r in passages.remove_repeats(documents(spark, rows)).collect()]
        assert sorted(removed) == [0] + [20] * 59


def test_words_that_differ_in_a_nul_are_different(spark):
    words = [f"w{i}" for i in range(25)]
    rows = [(1, " ".join(words)), (2, " ".join(w + "\x00" for w in words)), (3, " ".join(words))]
    got = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeats(documents(spark, rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 25}


def test_cover_aligns_any_two_positions():
    for a in range(passages.PERIOD):
        for b in range(passages.PERIOD):
            assert any((a + s) % passages.PERIOD in passages.COVER
                       and (b + s) % passages.PERIOD in passages.COVER
                       for s in range(passages.PERIOD))
