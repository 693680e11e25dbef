"""SentencePiece encoding and decoding for vocabularies made by merging pairs.

Encoding starts from single characters.  An agenda holds every pair of
neighbours that forms a piece of the vocabulary, best score first and leftmost
first among equals; the top pair is merged and its new neighbours join the
agenda, until no pair is left.  Characters outside the vocabulary become their
UTF-8 bytes' pieces.

No piece joins a character to a space after it, and none has a line feed
inside, so texts are encoded in chunks between those borders and each chunk
only once per Python worker.  The agendas of new chunks of one length are the
rows of a matrix and advance together.  Every new chunk is checked, batch by
batch, against the sentencepiece library.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.buffers import slices
from landfall.llm.chunks import ChunkStore
from landfall.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

#: Stands for a space inside pieces.
SPACE = "▁"
#: Chunks of up to this many characters are merged together.
SHORT_CHUNK = 24
NO_PAIR = np.iinfo(np.int32).max


def _space_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Chunks start at line feeds, and at spaces after anything but a space."""
    start = data == 0x0A
    # A space's mark may stand in the text itself; its last byte is 0x81.
    start[1:] |= (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def _text_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


class PieceEncoder:
    """One model file: its merges, its byte pieces and the library to check against."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=path)
        everything = range(lib.get_piece_size())
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in everything if lib.is_byte(i)}
        self.piece_ids = {lib.id_to_piece(i): i for i in everything
                          if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        crossing = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
        self.starts = _text_starts if any(map(crossing.search, self.piece_ids)) else _space_starts
        self._rank_pairs()

    def _rank_pairs(self) -> None:
        """Number all pieces, best score first, and list the pairs that form each."""
        self.score = {p: -self.library.get_score(i) for p, i in self.piece_ids.items()}
        self.pieces = sorted(self.piece_ids, key=self.score.__getitem__)
        self.rank = rank = {piece: i for i, piece in enumerate(self.pieces)}
        self.ids = np.array([self.piece_ids[p] for p in self.pieces], dtype=np.int64)
        pairs = sorted((rank[p[:i]] << 32 | rank[p[i:]], rank[p]) for p in self.pieces
                       for i in range(1, len(p)) if p[:i] in rank and p[i:] in rank)
        self.pairs = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([piece for _, piece in pairs] + [NO_PAIR], dtype=np.int64)
        # Ranks stand for scores except where some are equal, as those of runs of spaces are.
        merged = [p for p in self.pieces if len(p) > 1]
        times = Counter(self.score[p] for p in merged)
        equal = [p for p in merged if times[self.score[p]] > 1]
        self.equal = re.compile("|".join(map(re.escape, equal)) or "(?!)")
        self.letters = -1 - np.arange(0x110000)
        for piece, i in rank.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], NO_PAIR)

    def merge_rows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge chunks of one length, a row each; yields finished rows' numbers and ids.

        Symbols are pieces' ranks, or -1 - c for a character c outside the vocabulary.
        """
        rows = np.arange(len(symbols))
        agenda = self._pair_ranks(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            width = agenda.shape[1]
            every = np.arange(len(rows))
            best = np.argmin(agenda, axis=1) if width else every * 0
            top = agenda[every, best] if width else np.full(len(rows), NO_PAIR)
            if (done := top == NO_PAIR).any():
                yield rows[done], symbols[done]
                rows, symbols, agenda = rows[~done], symbols[~done], agenda[~done]
                best, top, every = best[~done], top[~done], np.arange(len(rows))
            if not len(rows):
                return
            symbols[every, best] = top
            kept = np.arange(width + 1) != best[:, None] + 1
            symbols = symbols[kept].reshape(len(rows), width)
            agenda = agenda[np.arange(width) != best[:, None]].reshape(len(rows), width - 1)
            for shift in (-1, 0):  # the pairs before and after the merged one
                at = np.flatnonzero((best + shift >= 0) & (best + shift < width - 1))
                pair = best[at] + shift
                agenda[at, pair] = self._pair_ranks(symbols[at, pair], symbols[at, pair + 1])

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk of any length, with a heap as its agenda."""
        symbols = list(chunk)
        after, before = list(range(1, len(chunk) + 1)), list(range(-1, len(chunk) - 1))

        def pair_at(left: int) -> tuple[float, int, str] | None:
            pair = symbols[left] + symbols[after[left]]
            return (self.score[pair], left, pair) if pair in self.score else None

        agenda = list(filter(None, map(pair_at, range(len(chunk) - 1))))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == len(chunk) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < len(chunk):
                before[right] = left
            for place in (before[left], left):
                if place >= 0 and after[place] < len(chunk) and (new := pair_at(place)):
                    heappush(agenda, new)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            ids.extend([self.piece_ids[symbol]] if symbol in self.piece_ids else self.outside(symbol))
        return ids

    def outside(self, character: str) -> list[int]:
        """Ids of a character outside the vocabulary."""
        if not self.bytes:
            return [self.library.unk_id()]
        return [self.bytes[byte] for byte in character.encode("utf-8")]

    def merge_all(self, chunks: list[str]) -> list[list[int]]:
        """Ids of every chunk, in which spaces are already marked."""
        lengths = np.fromiter((len(c) if not self.equal.search(c) else SHORT_CHUNK + 1
                               for c in chunks), dtype=np.int64, count=len(chunks))
        ids: list[list[int]] = [[]] * len(chunks)
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == length)
            if length > SHORT_CHUNK:
                for i in places.tolist():
                    ids[i] = self.merge(chunks[i])
                continue
            points = np.frombuffer("".join(chunks[i] for i in places.tolist()).encode("utf-32-le"),
                                   dtype=np.uint32).reshape(-1, length)
            for rows, symbols in self.merge_rows(self.letters[points]):
                known = (symbols >= 0).all(axis=1)
                found = self.ids[np.maximum(symbols, 0)].tolist()
                for i, whole, row in zip(places[rows].tolist(), known.tolist(), found):
                    ids[i] = row if whole else []
                for i, row in zip(places[rows[~known]].tolist(), symbols[~known].tolist()):
                    for s in row:
                        ids[i].extend([int(self.ids[s])] if s >= 0 else self.outside(chr(-1 - s)))
        return ids

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """Ids of new chunks; fails if the library disagrees on one of them."""
        marked = [chunk.replace(" ", SPACE) for chunk in chunks]
        ids = self.merge_all(marked)
        # The library marks a space in front of every text by itself.
        expected = self.library.encode([c.removeprefix(SPACE) for c in marked], num_threads=1)
        mark = self.piece_ids.get(SPACE)
        for chunk, ours, theirs in zip(marked, ids, expected):
            if chunk != SPACE and theirs != (ours if chunk[0] == SPACE else [mark, *ours]):
                raise ValueError(f"the sentencepiece library encodes {chunk!r} as {theirs}")
        return ids


@functools.lru_cache(maxsize=1)
def _worker_state(path: str) -> tuple[PieceEncoder, ChunkStore]:
    encoder = PieceEncoder(path)
    return encoder, ChunkStore(encoder.encode, encoder.starts)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the whole text's ids, and their text again.

    ``model_path`` is a merge-type (BPE) model that leaves texts as they are
    before encoding.  No begin or end ids are added.  Null and empty texts
    have no ids and decode to an empty text.  Rows may repeat; other columns
    are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store = _worker_state(model_path)
        for part in slices(batches, "text", 2_000_000):
            text = pc.fill_null(part.column("text"), "")
            spaced = pc.binary_join_element_wise(" ", text, "")  # as the library does
            ids, bounds = store.flat_ids(pc.if_else(pc.equal(text, ""), "", spaced))
            per_text = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
            decoded = encoder.library.decode(per_text, num_threads=1) if per_text else []
            yield pa.record_batch(
                [part.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                 pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
