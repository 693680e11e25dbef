import re
from collections import Counter

from pyspark.sql import functions as F

from landfall.llm import quality_rules
from tests.llm.rows import documents, odd_texts

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(re.findall("[A-Za-z]", text)), len(re.findall("[A-Z]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measurements_match_a_direct_count(spark, sf0001):
    texts = odd_texts() + [(200, "a\x00 a " * 3), (201, "x\nx\n\n \nx y\nx\r\n"), (202, "#" * 9 + "\n")]
    texts += [(r["doc_id"] + 1000, r["text"]) for r in
              spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = quality_rules.ledger(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], *(r[m] for m in quality_rules.MEASUREMENTS)) for r in got) == \
        sorted((i, *measured(t)) for i, t in texts)


def test_policies_and_ablations_agree_with_the_rules(spark):
    rows = quality_rules.ledger(documents(spark, odd_texts())).cache()
    failing = {name: {r["doc_id"] for r in rows.where(condition).collect()}
               for name, condition in quality_rules.RULES.items()}
    for policy, rules in quality_rules.POLICIES.items():
        bad = set().union(*(failing[r] for r in rules))
        kept = rows.where(quality_rules.passes(policy))
        assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in odd_texts()} - bad
        costs = {r["rule"]: r for r in quality_rules.ablations(rows, policy).collect()}
        assert set(costs) == set(rules)
        for rule in rules:
            others = set().union(*(failing[r] for r in rules if r != rule))
            assert costs[rule]["failing"] == len(failing[rule])
            assert costs[rule]["only_this"] == len(failing[rule] - others)
            assert costs[rule]["kept_without"] == rows.count() - len(others)


def test_published_policies_do_not_change(spark):
    assert [quality_rules.mask(p) for p in quality_rules.POLICIES.values()] == [3, 15, 63]


def test_keeps_good_and_drops_bad_documents(spark, sf001):
    """Against labels that the rules have not seen."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    result = quality_rules.document_quality(spark, sf001).join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in
            result.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "one two"), (5, "x"), (5, "x"), (5, None)]
    got = quality_rules.ledger(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["failed"]) for r in got) == [
        (0, 2, 1), (5, 0, 1), (5, 1, 33), (5, 1, 33)]
    empty = quality_rules.ledger(documents(spark, []))
    assert empty.count() == 0
    assert {r["kept_without"] for r in quality_rules.ablations(empty).collect()} == {0}
