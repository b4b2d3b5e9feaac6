"""Periodic runs against a plain search that tries every period at every place."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tradesight.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(24, 3 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repeating(pick, words, period, length, letters):
    block = [pick.randrange(letters) for _ in range(period)]
    return [block[i % period] for i in range(length)] + words


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_match_a_plain_search(letters):
    pick = random.Random(letters)
    for _ in range(60):
        words = []
        for _ in range(pick.randrange(1, 6)):
            period = pick.choice([1, 2, 3, 5, 8, 9, 11, 12, 17, 18, 20, 35, 36, 60])
            words = repeating(pick, words, period, int(period * pick.uniform(1, 7)), letters)
            words = [pick.randrange(letters) for _ in range(pick.randrange(40))] + words
        assert periodic_runs.find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_runs_inside_runs():
    """Blocks that repeat and hold smaller repetitions themselves."""
    inner = ([1, 2] * 20 + [3] * 30 + [4, 5, 6]) * 4 + [7] + [1, 2, 1, 2, 3] * 40
    assert periodic_runs.find_runs(np.array(inner, np.int64)) == plain_runs(inner)
    fibonacci, before = [1, 2], [1]
    while len(fibonacci) < 1500:
        fibonacci, before = fibonacci + before, fibonacci
    assert periodic_runs.find_runs(np.array(fibonacci, np.int64)) == plain_runs(fibonacci)


def test_documents(spark):
    loop = " ".join(["keep  going\tnow"] * 9)
    long_text = " ".join(f"w{i % 7000}" for i in range(25_000)) + " end"
    texts = [None, "", " \n", "one", "first " + loop + " last", loop, loop, "a a " * 30, long_text]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(None, loop, "k"), (5, loop, "k")], "doc_id long, text string, runs string")
    rows = periodic_runs.find_repetition(docs).collect()
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert len(rows) == len(texts) + 2 and [got[i] for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], "one")]
    assert got[4] == ([(1, 27, 3)], "first keep going now last") and got[5] == got[6] == got[None] == ([(0, 27, 3)], "keep going now")
    assert got[7] == ([(0, 30, 1)], "a a") and got[8] == ([(0, 25_000, 7000)], " ".join(f"w{i}" for i in range(7000)) + " end")
    assert periodic_runs.find_repetition(docs.limit(0)).count() == 0


def test_report_names_the_strongest_run(spark):
    words = "x y z " * 9 + "- " + "a b " * 13 + "- " + "c d " * 13
    docs = spark.createDataFrame([(1, words), (2, None)], "doc_id long, text string")
    first, second = sorted(periodic_runs.repetition_report(docs).collect(), key=lambda r: r.doc_id)
    runs = [(0, 27, 3), (28, 26, 2), (55, 26, 2)]
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0]))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 3, *best, 13_000, sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha("x y z - a b - c d"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha(""))
