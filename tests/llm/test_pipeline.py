"""Every stage takes the documents before it and keeps their columns."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_filter_and_keep_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    passage = " ".join(f"word{i}x" for i in range(60))
    own = {i: " ".join(f"own{i}x{j}" for j in range(90)) for i in (3, 4)}
    extra = [(-1, None), (-2, "12 34"), (-3, f"{own[3]} {passage} omega"), (-4, f"{own[4]} {passage}")]
    added = spark.createDataFrame(extra, "doc_id long, text string").select(
        "doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit("s").alias("source"),
        F.length("text").cast("long").alias("n_chars"))
    rows, seen = docs.unionByName(added), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, sf001)
        assert result.schema.names == docs.columns
        assert result.dtypes == docs.dtypes
        rows = result.checkpoint()
        seen[name] = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert not {-1, -2} & set(seen["language"]) and len(seen["language"]) >= docs.count() * 0.95
    assert "word5x" in seen["repeated_passages"][-4]  # the smaller id is the earlier one
    assert seen["repeated_passages"][-3] == f"{own[3]} omega"
    assert corpus_pipeline.STAGES[-1][1](spark, rows, sf001).count() > rows.count()


def test_stages_take_an_empty_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, sf001)
        assert rows.count() == 0


def test_unlabelled_documents_stay(spark):
    texts = ["Good morning", "Δέλτα", "日本", "12 34", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified(spark, rows, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(0, None), (1, None), (2, None)}


def test_a_copy_does_not_take_other_texts_of_its_id_along(spark):
    copied, own = (" ".join(f"{w}{i}" for i in range(50)) for w in ("copied", "own"))
    rows = spark.createDataFrame([(1, copied), (2, copied), (2, own)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()
    assert sorted(map(tuple, kept)) == [(1, copied), (2, own)]


def test_stages_keep_columns_that_operators_also_use(spark, sf001):
    names = ["score", "n_words", "simhash", "lang_pred", "n_removed", "digest", "kept_0"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    rows = docs.select(*[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names], *docs.columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, rows = rows.columns, stage(spark, rows, sf001).checkpoint()
        assert rows.columns == columns
    assert rows.count() > 100
    for name in names:
        assert rows.where(F.col(name) != F.concat(F.lit(f"{name} "), "doc_id")).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(4, text), (4, text), (None, text), (9, text), (None, "other text here"),
            (None, "other text here"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(4, text), (7, None), (None, "other text here")]
