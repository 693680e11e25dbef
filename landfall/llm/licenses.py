"""License notices and license texts in documents, found by votes on diagonals.

All runs of a few consecutive words of all documents are joined with the places
where the run stands in a template.  A match votes for its diagonal, the
difference of the two places: a template that stands in a document unbroken
puts all its votes on one diagonal, and one with words added or left out splits
them over a few neighbouring ones.  Neighbouring diagonals are merged, and a
template counts when enough of its runs are there.

There are three kinds of templates: short phrases that name a license, which only
count when their words stand consecutively; notices of one sentence; and whole
license texts.  The first two are matched by pairs of words, whole texts by
longer runs, as most of their pairs are common in any text.

Only built-in functions are used.  The templates are a constant of some thousand
rows, which is sent to every task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.tables import read_table

#: Phrases that name a license, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Notices in their usual wording, and the label of each.
NOTICES = {
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this work is licensed under the gnu general public license": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
}
#: Whole license texts, one file per label.
TEXTS_DIR = os.path.join(os.path.dirname(__file__), "license_texts")

#: For notices: words in a run, how far apart diagonals may lie that belong together,
#: and the share of a notice's runs that must be there.
PAIR, MAX_SHIFT, MIN_COVERAGE = 2, 2, 0.85
#: The same for whole texts, in which names and numbering differ.
RUN, TEXT_SHIFT, TEXT_COVERAGE = 5, 8, 0.6
#: A phrase has at most this many words, so that all its pairs fit in one long.
PHRASE_WORDS = 65

#: What stands between words once letters are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Columns that describe a template.
TEMPLATE = ["run_words", "template", "label", "is_phrase", "shift", "enough", "n_runs"]


def license_texts() -> dict[str, str]:
    """The whole license texts that come with this module, by label."""
    found = {}
    for file in sorted(os.listdir(TEXTS_DIR)):
        with open(os.path.join(TEXTS_DIR, file), encoding="utf-8") as handle:
            found[file.removesuffix(".txt")] = handle.read()
    return found


def _words(text: str) -> Column:
    # A separator before the first word makes it element 1, so places start at 1.
    return F.split(F.concat(F.lit(" "), F.lower(text)), BETWEEN_WORDS)


def _n_words(words: str) -> Column:
    return F.greatest(F.size(words) - 1 - F.when(F.element_at(words, -1) == "", 1).otherwise(0), F.lit(0))


def _runs(split: DataFrame, n: int) -> DataFrame:
    """A row for every place of ``words``: ``run``, the hash of the ``n`` words there, and ``w0, w1, ...``."""
    shifted = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(n)]
    names = [f"w{i}" for i in range(n)]
    return split.select(*[c for c in split.columns if c != "words"],
                        F.posexplode(F.arrays_zip(*shifted)).alias("pos", "at_pos")) \
        .select("*", *[F.col(f"at_pos.{w}").alias(w) for w in names]).drop("at_pos") \
        .withColumn("run", F.xxhash64(*names))


def _votes(split: DataFrame, templates: list[tuple[str, str, bool]], n: int, shift: int,
           coverage: float) -> DataFrame:
    """Every place where ``n`` words of a document stand in a template ``(text, label, is_phrase)``."""
    for text, _, _ in templates:
        if len(text.split()) < n:
            raise ValueError(f"a template needs {n} words at least: {text!r}")
    rows = [F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                     F.lit(is_phrase).alias("is_phrase")) for i, (text, label, is_phrase) in enumerate(templates)]
    known = split.sparkSession.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words("text")) \
        .select(F.lit(n).alias("run_words"), "template", "label", "is_phrase", F.lit(shift).alias("shift"),
                F.lit(coverage).alias("enough"), (_n_words("words") - n + 1).alias("n_runs"), "words")
    known = _runs(known, n).where(F.col("pos").between(1, F.col("n_runs"))).withColumnRenamed("pos", "at")
    same = F.col("d.run") == F.col("t.run")
    for i in range(n):
        same &= F.col(f"d.w{i}") == F.col(f"t.w{i}")
    return _runs(split, n).alias("d").join(F.broadcast(known).alias("t"), same).select(
        "doc_id", "digest", *TEMPLATE, (F.col("at") - 1).alias("at"), (F.col("pos") - F.col("at")).alias("diagonal"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None,
                  texts: dict[str, str] | None = None) -> DataFrame:
    """License phrases, notices and license texts in every row's whole text.

    ``phrases`` and ``notices`` map a wording to its label, ``texts`` a label to
    a whole license text.

    Returns ``doc_id, n_words, n_phrases`` (places where a phrase stands),
    ``first_word, last_word`` (the smallest and largest of them, from 0; null
    without any), ``phrase_labels, labels`` (sorted arrays, the second with
    the labels of notices and license texts too) and ``score``, the best
    coverage of a template that counts.

    A null text is empty.  Rows that share an id are judged by their own
    texts.  Other columns are not read.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    texts = license_texts() if texts is None else texts
    if any(len(phrase.split()) > PHRASE_WORDS for phrase in phrases):
        raise ValueError(f"a phrase has at most {PHRASE_WORDS} words")
    key = ["doc_id", "digest"]
    split = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .select("doc_id", F.xxhash64("text").alias("digest"), _words("text").alias("words"))
    counted = split.select(*key, _n_words("words").cast("long").alias("n_words"))

    short = [*((t, label, True) for t, label in phrases.items()), *((t, label, False) for t, label in notices.items())]
    votes = _votes(split, short, PAIR, MAX_SHIFT, MIN_COVERAGE)
    if texts:
        long = [(text, label, False) for label, text in texts.items()]
        votes = votes.unionByName(_votes(split, long, RUN, TEXT_SHIFT, TEXT_COVERAGE))
    template = [*key, *TEMPLATE]
    # One bit per run of the template, 64 to a block; equal rows of a document set the same bits.
    diagonals = votes.groupBy(*template, "diagonal", F.expr("at div 64").alias("block")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("found"))
    along = Window.partitionBy(*key, "run_words", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("shift")
    whole = F.col("is_phrase") & (F.bit_count("found") == F.col("n_runs"))
    spans = diagonals.withColumn("new", F.when(apart, 1).otherwise(0)) \
        .withColumn("span", F.sum("new").over(along)) \
        .groupBy(*template, "span", "block").agg(
            F.bit_count(F.bit_or("found")).alias("n_found"), F.count_if(whole).alias("places"),
            F.min(F.when(whole, F.col("diagonal"))).alias("first_word"),
            F.max(F.when(whole, F.col("diagonal"))).alias("last_word")) \
        .groupBy(*template, "span").agg(
            (F.sum("n_found") / F.col("n_runs")).alias("coverage"), F.sum("places").alias("places"),
            F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    valid = F.when(F.col("is_phrase"), F.col("places") > 0) \
        .otherwise(F.col("coverage") >= F.col("enough"))
    found = spans.where(valid).groupBy(*key).agg(
        F.sum("places").alias("n_phrases"), F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    same = F.col("c.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("c.digest") == F.col("f.digest"))
    none = F.array().cast("array<string>")
    return counted.alias("c").join(found.alias("f"), same, "left").select(
        "c.doc_id", "n_words", F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document, labels joined by commas."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
