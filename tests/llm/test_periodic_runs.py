import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import periodic_runs
from tests.llm.rows import documents, odd_texts

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs_of(words):
    """Every run, found by comparing all words at every distance."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(24, 3 * period) and not any(
                    words[i:i + length - p] == words[i + p:i + length] for p in range(1, period)):
                found.append((i, length, period))
            i = j + 1 if j == i else j
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(seed=4):
    """Texts made up for the test, with runs of many periods, next to and inside each other."""
    rng = random.Random(seed)
    texts = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            block = [f"w{rng.randrange(rng.choice([1, 2, 40]))}" for _ in range(rng.randrange(1, 40))]
            words += (block * rng.randrange(1, 9))[rng.randrange(3):]
        texts.append((500 + i, rng.choice([" ", "\n", "  "]).join(words)))
    return texts


@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=12),
                                   st.integers(1, 12)), max_size=5), min_size=1, max_size=4))
def test_finds_exactly_the_runs(texts):
    texts = [[w for block, times in text for w in block * times] for text in texts]
    flat = np.array([w for text in texts for w in text], dtype=np.uint64) * FACTOR
    want, first = [], 0
    for text in texts:
        want += [(start + first, length, period) for start, length, period in runs_of(text)]
        first += len(text)
    got = periodic_runs.find_runs(flat, np.array([len(t) for t in texts]))
    assert [tuple(run) for run in got.tolist()] == want


def test_digests_match_a_direct_version(spark):
    texts = odd_texts() + looping_texts()
    got = {}
    for row in periodic_runs.run_digests(documents(spark, texts)).collect():
        got.setdefault(row["doc_id"], []).append(tuple(row)[1:])
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 2000 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (len(runs), *best, best[0] is not None and 1000 * best[1] // best[2] or None,
                hashlib.sha256(lines.encode()).hexdigest(),
                hashlib.sha256(kept.encode()).hexdigest()) in got[doc_id]
    assert sum(map(len, got.values())) == len(texts)


def test_text_without_runs_is_unchanged_and_white_space_stays(spark):
    loop = "a\tb\n" * 12
    rows = [(1, " x  y\n"), (2, None), (None, loop + "end\n"), (2, "")]
    got = {(r["doc_id"], r["text"]): r["runs"] for r in
           periodic_runs.collapse_runs(documents(spark, rows)).collect()}
    assert set(got) == {(1, " x  y\n"), (2, None), (None, "a\tb\nend\n"), (2, "")}
    assert [tuple(r) for r in got[None, "a\tb\nend\n"]] == [(0, 24, 2)]
    assert periodic_runs.run_digests(documents(spark, [])).count() == 0
