"""Small made-up document tables for the tests."""

import os
import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("n_words", T.IntegerType()),
    T.StructField("score", T.StringType()), T.StructField("bucket", T.StringType())])


def documents(spark, texts):
    """A table of (doc_id, text) rows with columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "xx", 1, "a", "b") for i, t in texts], DOCUMENTS)


def odd_texts(seed=1):
    """Null, empty and very long texts, repeated rows, rare characters and shared passages."""
    rng = random.Random(seed)
    words = ["Alpha", "beta,", "gamma", "Δέλτα", "naïve", "日本", "zeta.", "x", "MIT", "License"]
    shared = " ".join(rng.choices(words, k=35))
    texts = [None, "", " \n\t ", "one", "\x0b\x0c", "two  words", "a b　c ▁ d\x1ce",
             "💡 \x00 <|endoftext|> </s>", "w" * 70_000, shared, shared, f"start {shared} end"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(30)]
    texts += ["\n".join(rng.choices(words, k=9_000)), f"{shared}\n{shared}", shared.lower()]
    return [(i * 3 % 101, t) for i, t in enumerate(texts)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
