"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in a
sample of a language.  Text in that language needs few, long phrases; text in
another one needs many.  With ``n`` sample letters, ``phrases * log2(n)``
bits per letter estimates the cross entropy, and the language with the lowest
estimate wins.

A suffix automaton of each sample finds the phrases with one table look-up
per letter.  All texts of a slice and all languages step together in numpy.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.buffers import slices
from landfall.sources.tables import read_table

UNDETERMINED = "und"

#: The sample of a language: at most so many labelled documents, and from the
#: middle of each at most so many characters.
SAMPLE_DOCUMENTS = 160
SAMPLE_CHARS = 240

#: Codes of characters: 0 for anything but letters, 1 for letters outside the
#: samples' most frequent ones, and one for each of those.
CODES = 64
#: A text is parsed in stretches of this many letters, for every language alike.
STRETCH = 512


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", documents: int = SAMPLE_DOCUMENTS,
          chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A sample of text for every label, from at most ``documents`` rows each.

    Rows without a text or label are not used.  The rows are picked by a hash
    of their id, so the sample is the same in every run.  It reaches the
    driver; its size depends on the number of labels, not of rows.
    """
    rows = labelled.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).alias("lang"),
                           F.col(text_col).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "id", "lang", F.expr(f"substring(text, greatest(1, int((length(text) - {chars}) / 2)),"
                             f" {chars})").alias("sample"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "sample")
    picked = rows.withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= documents).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(picked, key=lambda r: (r["lang"], r["rank"])):
        samples.setdefault(row["lang"], []).append(row["sample"])
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def _letter_codes(samples: tuple[str, ...]) -> np.ndarray:
    """The code of every code point; upper and lower case share one."""
    seen = Counter(c for c in "".join(samples).lower() if c.isalpha())
    code = {c: i + 2 for i, (c, _) in enumerate(sorted(seen.most_common(CODES - 2)))}
    table = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            table[point] = code.get(c.lower(), 1)
    return table


def _encode(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, each run of other characters as one 0, and their lengths."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = table[np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)]
    if not len(codes):
        return codes, lengths
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    ends = np.cumsum(lengths)
    first = (ends - lengths)[lengths > 0]
    keep[first] = codes[first] > 0
    kept = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], kept[ends] - kept[ends - lengths]


def suffix_automaton(codes: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class _Model:
    """Step table of all languages' automata.

    A step's value is the next state's row; its lowest bit says that a new
    phrase began.  Each language has a state from which every step begins one.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        self.codes = _letter_codes(tuple(text for _, text in samples))
        tables, self.begin, self.bits, base = [], [], [], 0
        for _, text in samples:
            coded, _ = _encode([text], self.codes)
            moves = suffix_automaton(coded.tobytes())
            begin = base + CODES * len(moves)
            fresh = np.full(CODES, begin + 1, dtype=np.int32)
            for c, state in moves[0].items():
                fresh[c] = base + CODES * state + 1
            table = np.tile(fresh, (len(moves) + 1, 1))
            for state, steps in enumerate(moves):
                if steps:
                    table[state, list(steps)] = [base + CODES * x for x in steps.values()]
            tables.append(table.ravel())
            self.begin.append(begin)
            self.bits.append(np.log2(max(2, len(coded))))
            base += table.size
        self.steps = np.concatenate(tables)

    def phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of every text (row) in every language (column)."""
        parts = -(-lengths // STRETCH)
        doc = np.repeat(np.arange(len(lengths)), parts)
        inside = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        start = np.repeat(np.cumsum(lengths) - lengths, parts) + inside
        size = np.minimum(STRETCH, lengths[doc] - inside)
        order = np.argsort(-size, kind="stable")
        start, doc, size = start[order], doc[order], size[order]
        live = np.searchsorted(-size, -np.arange(STRETCH), side="left")
        found = np.zeros((len(self.begin), len(start)), dtype=np.int32)
        for column, begin in enumerate(self.begin):
            state, count = np.full(len(start), begin, dtype=np.int32), found[column]
            for i in range(STRETCH):
                n = live[i]
                if not n:
                    break
                state = self.steps[state[:n] + codes[start[:n] + i]]
                count[:n] += state & 1
                state &= -2
        return np.stack([np.bincount(doc, weights=row, minlength=len(lengths))
                         for row in found], axis=1)


@functools.lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> _Model:
    return _Model(samples)


def identify(docs: DataFrame, samples: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, found from each whole text alone.

    ``samples`` are those of ``learn``.  ``score`` is how much the best
    language's bits per letter fall below the second best's, from 0 to 1.
    Texts that are null or have no letter, and all texts if there are no
    samples, get ``und`` and score 0.  Equal languages: the first by name.
    All other columns stay as they are, but for columns of those two names;
    an empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "score")
    model_of = tuple(sorted(samples.items()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_of) if model_of else None
        for part in slices(batches, text_col):
            best = np.full(part.num_rows, UNDETERMINED, dtype=object)
            score = np.zeros(part.num_rows)
            if model:
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                codes, lengths = _encode(texts, model.codes)
                bits = model.phrases(codes, lengths) * model.bits
                known = lengths > 0  # without letters nothing is left of a text
                names = np.array(model.languages, dtype=object)
                best[known] = names[np.argmin(bits[known], axis=1)]
                ranked = np.sort(bits[known], axis=1)
                score[known] = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else 1.0
            yield pa.record_batch([*part.columns, pa.array(best, pa.string()), pa.array(score)],
                                  names=[*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the last quarter, on which the accuracy can be measured.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
