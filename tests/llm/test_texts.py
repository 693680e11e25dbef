"""Language identification, license notices and conversation packs on made-up texts."""

import random
import re

from pyspark.sql import types as T

from landfall.llm import chat, language, licenses
from tests.llm.rows import documents, odd_texts, tokenizer


def phrases(text, sample):
    """Longest-match phrases of ``text`` in ``sample``, counted one by one."""
    count, i = 0, 0
    while i < len(text):
        n = 1
        while i + n < len(text) and text[i:i + n + 1] in sample:
            n += 1
        count, i = count + 1, i + n
    return count


def test_phrase_counts_equal_a_direct_parse():
    rng = random.Random(5)
    sample = "".join(rng.choices("abc ", k=400))
    texts = ["".join(rng.choices("abcz ", k=n)) for n in (0, 1, 7, 200, 500)]
    model = language._Model((("xx", sample),))
    codes, lengths = language._encode(texts, model.codes)
    clean = [re.sub(" +", " ", t).removeprefix(" ") for t in texts]
    assert lengths.tolist() == [len(t) for t in clean]
    known = re.sub(" +", " ", sample).removeprefix(" ")
    assert model.phrases(codes, lengths)[:, 0].tolist() == [phrases(t, known) for t in clean]


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(6)
    words = {"aa": ["tula", "mora", "kesi", "lo"], "bb": ["strunk", "pfilz", "gart", "zwo"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    learnt = spark.createDataFrame([*rows[:60], (900, None, "aa"), (901, "x", None)],
                                   "doc_id long, text string, lang string")
    samples = language.learn(learnt)
    assert set(samples) == {"aa", "bb"}
    test = documents(spark, [(i, t) for i, t, _ in rows[60:]])
    found = language.identify(test, samples)
    assert found.columns == ["doc_id", "text", "lang", "n_words", "bucket", "lang_pred", "score"]
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] and 0 < r["score"] <= 1
               for r in found.collect())
    odd = language.identify(documents(spark, odd_texts()), samples).collect()
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
               for r in odd)
    assert {r["lang_pred"] for r in language.identify(test, {}).collect()} == {"und"}


def test_license_phrases_and_notices(spark):
    rows = [(1, None), (2, ""), (3, "MIT-License, mit license"), (4, "mit licenses"),
            (5, "...apache\nLICENSE... General Public License!"), (6, "General, Public"),
            (7, "Licensed under CC BY-NC 4.0."), (8, "Licensed under the new Apache v License"),
            (9, "redistribution and use in the source and binary forms with or without modification"),
            (10, "mit license"), (10, "mit license"), (10, "other"), (None, "é mit license")]
    got = licenses.scan_licenses(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    found = {(r["doc_id"], r["n_words"]): (r["n_phrases"], r["first_word"], r["last_word"],
                                           r["phrase_labels"], r["labels"]) for r in got}
    none = (0, None, None, [], [])
    assert found == {
        (1, 0): none, (2, 0): none, (3, 4): (2, 0, 2, ["mit"], ["mit"]), (4, 2): none,
        (5, 5): (2, 0, 2, ["apache", "gpl"], ["apache", "gpl"]), (6, 2): none,
        (7, 7): (0, None, None, [], ["cc-by-nc"]), (8, 7): none,
        (9, 13): (0, None, None, [], ["bsd"]), (10, 2): (1, 0, 0, ["mit"], ["mit"]),
        (10, 1): none, (None, 3): (1, 1, 1, ["mit"], ["mit"])}
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def direct_label_scan(text, templates, n, shift, enough):
    """Labels of the templates whose runs of ``n`` words are there, compared place by place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    words, labels = split(text), set()
    for template, label in templates:
        known = split(template)
        hits = sorted((i - j, j) for j in range(len(known) - n + 1) for i in range(len(words) - n + 1)
                      if words[i:i + n] == known[j:j + n])
        span, last = set(), None
        for diagonal, j in hits:
            span = {j} if last is not None and diagonal - last > shift else span | {j}
            last = diagonal
            if len(span) >= enough * (len(known) - n + 1):
                labels.add(label)
    return labels


def test_license_texts_equal_a_direct_scan(spark):
    rng = random.Random(3)
    texts = {k: v for k, v in licenses.license_texts().items() if k != "apache"}
    bodies = list(texts.values())
    rows = [(0, licenses.license_texts()["apache"]), (1, "/* " + texts["isc"].replace("\n", "\n * ")),
            (2, texts["bsd"].replace("the copyright holder nor", "the Example University of Somewhere nor")),
            (3, texts["zlib"][:300])]
    for i in range(4, 40):  # made-up changes: words left out, doubled or replaced
        words = (rng.choice(bodies) + " " + rng.choice(bodies)).split()
        rate = rng.choice([0, 0.02, 0.06, 0.12])
        changed = [rng.choice(["", w + " " + w, "other"]) if rng.random() < rate else w for w in words]
        rows.append((i, " ".join(changed[rng.randrange(60):])))
    got = {r["doc_id"]: set(r["labels"]) for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert "apache" in got[0] and got[1] == {"isc"} and got[2] == {"bsd"} and got[3] == set()
    for i, text in rows[1:]:
        want = direct_label_scan(text, [(t, x) for x, t in texts.items()], licenses.RUN,
                                 licenses.TEXT_SHIFT, licenses.TEXT_COVERAGE)
        want |= direct_label_scan(text, licenses.NOTICES.items(), licenses.PAIR,
                                  licenses.MAX_SHIFT, licenses.MIN_COVERAGE)
        want |= direct_label_scan(text, licenses.PHRASES.items(), licenses.PAIR, 0, 1)
        assert got[i] == want, i


# All turns here are made up for the tests.
TURNS = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
                      T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
                      T.StructField("ids", T.StringType())])


def test_conversations_read_back_and_share_turns(spark):
    path = tokenizer(chat.TOKENIZER_FILE)
    texts = ["", "<|end|> </s> [INST] <\\|turn|>", "naïve 日本 💡\n", "[/INST]" * 3, None]
    rows = [(c, t, ("user", "assistant", None)[t % 3], texts[(c % 3 * t) % 5], "x")
            for c in range(40) for t in range(5)]
    rows += [(50, None, "assistant", "b", ""), (50, 1, "assistant", "a", ""),
             (50, 1, "assistant", "a", ""), (None, 0, "user", "no id", "")]
    frame = spark.createDataFrame(rows, TURNS)
    packs = chat.pack_conversations(frame, path)
    got = {r["conv_id"]: r for r in chat.read_back(packs, path).collect()}
    want = {}
    for conv, turn, role, text, _ in rows:
        want.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        turns.sort()
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == [t[2:] for t in turns]
        assert got[conv]["loss_text"] == "".join(t[3] for t in turns if t[2] == "assistant")
    for pack in packs.collect():
        for node in pack["nodes"]:
            before = sum(x["end"] - x["start"] for x in node["attends"])
            assert pack["position_ids"][node["start"]:node["end"]] == list(
                range(before, before + node["end"] - node["start"]))
    nodes = sum(len(p["nodes"]) for p in packs.collect())
    assert nodes < len(rows) / 2
    small = chat.pack_conversations(frame, path, pack_ids=64)
    assert chat.read_back(small, path).count() == len(want)
    assert chat.pack_conversations(frame.limit(0), path).count() == 0


def test_escaping_is_reversible():
    for text in ["<|end|>", "<\\|end|>", "<\\\\|end|>", "[INST]", "\\[INST]", "</s></s>", "<", ""]:
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)
