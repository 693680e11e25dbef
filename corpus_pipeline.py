"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import language, packing, passages, simhash
from landfall.session import new_run_dir
from landfall.sources.tables import read_table


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with plain names for all columns but the ``used`` ones.

    Operators add columns of their own, which must not meet the documents'.
    """
    return docs.toDF(*[c if c in used else f"kept_{i}" for i, c in enumerate(docs.columns)])


def taken_back(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs``, under their names, from what an operator made of ``set_aside``."""
    return result.select([F.col(c if c in used else f"kept_{i}").alias(c)
                          for i, c in enumerate(docs.columns)])


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and fill in missing labels.

    Without any labelled text to learn from, missing labels stay null.
    """
    samples = language.learn(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    used = ("doc_id", "text", "lang")
    found = language.identify(set_aside(docs, *used), samples)
    known = found.where(F.col("lang_pred") != language.UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
    return taken_back(known, docs, *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id.

    Rows without an id come last, and texts that share an id by their hash.  Of
    equal rows one stays.  A text goes for what it says itself, not for what
    another row under its id says.
    """
    used = ("doc_id", "text")
    rows = set_aside(docs, *used).withColumn("digest", F.xxhash64("text"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    found = simhash.with_fingerprint(rows.select("doc_id", "digest", "text"), "simhash") \
        .select("simhash", place.alias("place")).checkpoint()
    grouped = simhash.group_fingerprints(found, "place").checkpoint()

    def same(other: str) -> Column:
        return F.col("r.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & \
            F.col("r.digest").eqNullSafe(F.col(f"{other}.digest"))

    later = grouped.where("place <> first").select("place.doc_id", "place.digest").distinct()
    kept = rows.alias("r").join(later.alias("l"), same("l"), "left_anti")
    repeated = grouped.where("place = first").groupBy("place").count().where("count > 1") \
        .select("place.doc_id", "place.digest").checkpoint()
    if not repeated.isEmpty():  # equal rows of one id
        once = kept.join(repeated.alias("d"), same("d"), "left_semi").dropDuplicates(["doc_id", "digest"])
        kept = kept.join(repeated.alias("d"), same("d"), "left_anti").unionByName(once)
    return taken_back(kept, docs, *used)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents left without a word.

    ``n_chars``, if there, is counted anew.
    """
    used = ("doc_id", "text")
    cut = passages.remove_repeats(set_aside(docs, *used))
    kept = taken_back(cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))),
                      docs, *used)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and cut them into sequences of power-of-two lengths."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
