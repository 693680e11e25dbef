"""Packing, token counts and piece encoding against the tokenizers on whole texts."""

import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import packing, pieces, token_counts
from landfall.llm.chunks import ChunkStore, tokenizer_chunks
from tests.llm.rows import documents, odd_texts, tokenizer


def test_pieces_hold_every_id_once(spark):
    path = tokenizer(packing.TOKENIZER_FILE)
    rows = odd_texts()
    got = packing.pack(documents(spark, rows), path).collect()
    assert len({r["sequence_id"] for r in got}) == len(got)
    assert all(r["length"] == 2 ** r["bucket"] <= packing.MAX_LENGTH for r in got)
    by_doc = defaultdict(list)
    for row in got:
        by_doc[row["doc_id"]].append(row)
    encode = Tokenizer.from_file(path).encode
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        read = []
        for row in sorted(by_doc[doc_id], key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"]) == (len(read), len(ids))
            read += struct.unpack(f"<{row['length']}I", row["ids"])
        assert read == ids
    assert packing.pack(documents(spark, []), path).count() == 0


def test_buckets_are_written_apart(spark, scratch):
    pieces_of = packing.pack(documents(spark, odd_texts()), tokenizer(packing.TOKENIZER_FILE))
    packing.write_buckets(pieces_of, f"{scratch}/buckets")
    back = spark.read.parquet(f"{scratch}/buckets/bucket=0")
    assert back.count() > 0 and back.where("length != 1").count() == 0


def test_totals_for_every_context_limit(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 7)
    path = tokenizer(token_counts.TOKENIZER_FILE)
    rows = odd_texts() + [(5, "again"), (5, "again")]
    histogram = token_counts.length_histogram(documents(spark, rows), path)
    got = token_counts.context_totals(histogram).collect()
    encode = Tokenizer.from_file(path).encode
    lengths = [len(encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert {r["n_tokens"]: r["n_docs"] for r in got} == Counter(lengths)
    for row in got:
        n = row["n_tokens"]
        assert row["n_longer"] == sum(x > n for x in lengths)
        assert row["tokens_truncated"] == sum(min(x, n) for x in lengths)
        assert row["tokens_in_full"] == sum(x for x in lengths if x <= n)
        assert abs(row["quantile"] - sum(x <= n for x in lengths) / len(lengths)) < 1e-12
    assert token_counts.context_totals(token_counts.length_histogram(
        documents(spark, []), path)).count() == 0


def test_ids_and_text_equal_the_library(spark):
    path = tokenizer(pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = odd_texts()
    got = {r["doc_id"]: r for r in pieces.encode_pieces(documents(spark, rows), path).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "")
        assert got[doc_id]["ids"] == ids
        assert got[doc_id]["decoded"] == library.decode(ids)
    assert pieces.encode_pieces(documents(spark, []), path).count() == 0


ENCODER = pieces.PieceEncoder(tokenizer(pieces.MODEL_FILE))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab the▁é\n日.,💡", min_size=1, max_size=40))
def test_merging_by_heap_and_by_matrix_agree_with_the_library(text):
    marked = pieces.SPACE + text.replace(" ", pieces.SPACE)
    ids = ENCODER.library.encode(text)
    assert ENCODER.merge(marked) == ids
    assert ENCODER.merge_all([marked]) == [ids]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_chunks_in_a_row_are_the_ids_of_the_text(name):
    library = Tokenizer.from_file(tokenizer(name))
    store = tokenizer_chunks(tokenizer(name))
    small = ChunkStore(store.encode, max_chunks=5)  # is emptied all the time
    part = st.sampled_from(["a", "b\x00", "B", "é", "×", "÷", "ő", "'s", "'", ".", ",", ";", "!", "?", ")",
                            '"', "*", "%", "&", "$", "#", "|", "<", ">", " ", "  ", "\n", "́", "7",
                            "<|endoftext|>", "<|startoftext|>", "word", "日本", "💡", "　"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(part, max_size=12).map("".join), min_size=1, max_size=4))
    def check(texts):
        want = [library.encode(text, add_special_tokens=False).ids for text in texts]
        for chunks in (store, small):
            ids, bounds = chunks.flat_ids(pa.array(texts, pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want

    check()
