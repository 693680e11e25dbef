"""Token totals for every context limit, from one exact histogram of lengths.

Documents are counted by their encoded length.  The histogram is small beside
the corpus, and its suffix sums answer at once, for any limit, how many
documents are longer, how many tokens remain when each document is cut at the
limit, and which share of documents fits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.buffers import slices
from landfall.llm.chunks import tokenizer_chunks
from landfall.session import shared_dir
from landfall.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Lengths summed together before the sums over all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length.

    ``tokenizer_path`` is a byte-level ``tokenizers`` file.  Null and empty
    texts have length 0, every row counts, and an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = tokenizer_chunks(tokenizer_path)
        for part in slices(batches, "text"):
            found, n = np.unique(store.lengths(part.column("text")), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(n)], names=["n_tokens", "n"])

    return docs.select(F.col(text_col).alias("text")) \
        .mapInArrow(count, "n_tokens long, n long") \
        .groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, taken as a context limit.

    ``n_docs`` documents have exactly that length and ``n_longer`` more;
    ``quantile`` is the share of documents that fit; ``tokens_in_full`` are
    the tokens of those that fit, and ``tokens_truncated`` those left when
    every document is cut at the limit.  Between two lengths that occur,
    the truncated total grows by ``n_longer`` per token.

    The sums run over blocks of lengths first and within each block then, so
    the step over all rows sees one row per block of ``BLOCK`` lengths.
    """
    tokens = F.col("n_docs") * F.col("n_tokens")
    rows = histogram.select("n_tokens", "n_docs", tokens.alias("tokens"),
                            F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")) \
        .select("block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("docs_after"),
                F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after"),
                F.sum("d").over(everything).alias("all_docs"),
                F.sum("t").over(everything).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("docs_after") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))
    longer_tokens = F.col("tokens_after") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return rows.join(blocks, "block") \
        .withColumns({"n_longer": longer, "longer_tokens": longer_tokens}) \
        .select("n_tokens", "n_docs", "n_longer",
                (1 - F.col("n_longer") / F.col("all_docs")).alias("quantile"),
                (F.col("all_tokens") - F.col("longer_tokens")).alias("tokens_in_full"),
                (F.col("all_tokens") - F.col("longer_tokens")
                 + F.col("n_longer") * F.col("n_tokens")).alias("tokens_truncated"))


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit that matters."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shared_dir(spark)
    # Two parts of the totals read the histogram; the texts are encoded once for both.
    histogram = length_histogram(read_table(spark, tables_dir, "documents"), path).checkpoint()
    return context_totals(histogram)
