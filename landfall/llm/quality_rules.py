"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger holds the measurements
and one bit per rule that the document fails, so that a policy (a set of
rules) is a mask: a document passes when none of the mask's bits is set.
Changing a policy, comparing two of them, or asking what a single rule costs
reads only the ledger, never the texts.

A rule's bit is its place in ``RULES``.  Append new rules at the end and leave
published policies as they are, so that stored ledgers stay readable.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.buffers import (
    WHITE_SPACE, keyed, per_text, slices, text_bytes, window_hashes, word_hashes, word_spans)
from landfall.sources.tables import read_table

#: Rules by name: a document fails when the condition on its measurements holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > n_letters",
    "word_length": "word_chars < 2 * n_words OR n_letters > 30 * n_words",
}
#: Rules of each published policy.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2024-1": ["few_words", "repeated_words", "repeated_lines", "symbols"],
    "2024-2": ["few_words", "repeated_words", "repeated_lines", "symbols", "capitals",
               "word_length"],
}
CURRENT_POLICY = "2024-2"

#: Words in the windows that are searched for repeats.
WINDOW = 5
HASH_FACTOR = 0x9E3779B97F4A7C15

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
LETTERS = CAPITALS.copy()
LETTERS[ord("a"):ord("z") + 1] = True
#: Bytes that start a character.
LEADS = np.ones(256, dtype=bool)
LEADS[0x80:0xC0] = False

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_lines",
                "n_dup_lines", "n_repeat_words"]


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its lines with a word, and those of them that equal an earlier line."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    inked = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data])])
    some = inked[ends] > inked[starts]
    starts, ends = starts[some], ends[some]
    text = np.searchsorted(offsets, starts, side="right") - 1
    keys = keyed(word_hashes(data, starts, ends), text)
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(text, minlength=n)
    return lines, lines - np.bincount(text[first], minlength=n)


def _repeated_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: words in windows that stand in it twice or more."""
    text = np.repeat(np.arange(len(counts)), counts)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    whole = np.flatnonzero(text[:len(text) - WINDOW + 1] == text[WINDOW - 1:]) \
        if len(words) >= WINDOW else np.zeros(0, dtype=np.int64)
    keys = keyed(window_hashes(words, WINDOW, HASH_FACTOR)[whole], text[whole])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered[whole[repeated]] += 1
    covered[whole[repeated] + WINDOW] -= 1
    return np.bincount(text[np.cumsum(covered)[:-1] > 0], minlength=len(counts))


def measure_texts(column: pa.Array) -> list[np.ndarray]:
    """The ``MEASUREMENTS`` of every text."""
    data, offsets = text_bytes(column)
    starts, ends, counts = word_spans(data, offsets)
    lines, dup_lines = _repeated_lines(data, offsets)
    return [counts, per_text(LEADS[data] & ~WHITE_SPACE[data], offsets),
            per_text(SYMBOLS[data], offsets), per_text(LETTERS[data], offsets),
            per_text(CAPITALS[data], offsets), lines, dup_lines,
            _repeated_words(word_hashes(data, starts, ends), counts)]


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of all rules that a row fails.

    Words are runs of characters other than ASCII white space.  Measured are
    words, the characters in them, symbols (``# * $ % & | < >``), ASCII
    letters and capitals, lines with a word, those of them that equal an
    earlier line, and words in five-word windows found twice or more.

    A null or empty text has no words and fails ``few_words`` alone.  Each row
    is judged by its own text, also when ids repeat or are null.  Other
    columns are not read.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts = [pa.array(c.astype(np.int64)) for c in measure_texts(part.column("text"))]
            yield pa.record_batch([part.column("doc_id"), *counts], names=["doc_id", *MEASUREMENTS])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASUREMENTS)
    measured = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.col(text_col).alias("text")).mapInArrow(compute, schema)
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: str | Iterable[str], failed: Column | str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules.

    ``policy`` is a name in ``POLICIES`` or a list of rules.
    """
    rules = POLICIES[policy] if isinstance(policy, str) else policy
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(F.lit(mask(rules)).cast("long")) == 0


def ablations(rows: DataFrame, policy: str | Iterable[str] = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy costs: ``rule, failing, only_this, kept_without``.

    ``failing`` documents fail the rule, ``only_this`` of them fail no other
    rule of the policy, and ``kept_without`` is how many the policy would keep
    if the rule were left out.  The ledger is first counted per combination of
    bits, of which there are few, however many documents it has.  An empty
    ledger gives zeros.
    """
    rules = sorted(set(POLICIES[policy] if isinstance(policy, str) else policy),
                   key=list(RULES).index)
    combinations = rows.groupBy(
        F.col("failed").bitwiseAND(F.lit(mask(rules)).cast("long")).alias("bits")) \
        .agg(F.count(F.lit(1)).alias("documents"))
    named = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit"))
                      for name in rules])

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0).cast("long"))

    one_each = rows.sparkSession.range(1).select(F.inline(named))
    without = F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0
    # Every rule also meets a row of no documents, so that it shows up in an empty ledger.
    spread = combinations.select("documents", "bits", F.inline(named)).unionByName(
        one_each.select(F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("bits"),
                        "rule", "bit"))
    return spread.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        total(F.col("bits") == F.col("bit")).alias("only_this"),
        total(without).alias("kept_without"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, and whether it passes the base and the current policy."""
    return ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes(CURRENT_POLICY).alias("kept"), "failed")
