"""Spelling families against a plain comparison of all names. The names are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest
from oracle import duck

from tradesight.operators import spelling
from tradesight.plans import strategy


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_families(counts):
    """{name: family}, from {name: trades}."""
    names, root = sorted(counts), {n: n for n in counts}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            most = max(len(a), len(b)) // 5
            if abs(len(a) - len(b)) <= most and distance(a, b) <= most:
                root[find(a)] = find(b)
    members = defaultdict(list)
    for n in names:
        members[find(n)].append(n)
    return {n: min(members[find(n)], key=lambda m: (-counts[m], m)) for n in names}


@pytest.mark.parametrize("seed", [1, 2])
def test_families_match_a_plain_comparison(spark, seed):
    pick = random.Random(seed)
    names = {"", "a", "ab", "星轨ea", "星轨eb", "星 轨"}
    while len(names) < 220:
        name = "".join(pick.choice("abc星") for _ in range(pick.choice([4, 5, 5, 6, 8, 10, 12, 16, 25])))
        for _ in range(pick.randrange(4)):
            names.add(name)
            at = pick.randrange(len(name))
            name = name[:at] + pick.choice(["", "x", name[at] + "y"]) + name[at + 1:]
    counts = {n: pick.randrange(1, 5) for n in names}
    found = spelling.spelling_families(spark.createDataFrame(list(counts.items()), "name string, trade_count long"))
    assert {r.name: r.family for r in found.collect()} == plain_families(counts)


def test_spellings_of_the_ledger(spark, sf001):
    trades = duck(sf001).sql("SELECT DISTINCT ticket, login, comment FROM trade_ledger WHERE comment IS NOT NULL").fetchall()
    own = defaultdict(list)
    for _, login, comment in trades:
        name = re.sub(r"\s+", "", comment.lower())
        if name and not name.startswith(strategy.NOT_A_NAME):
            own[name].append((login, comment))
    families = plain_families({n: len(t) for n, t in own.items()})
    want = {(n, families[n], len(t), len({login for login, _ in t}), sum(c.startswith("星轨") for _, c in t)) for n, t in own.items()}
    assert {tuple(r) for r in strategy.strategy_spellings(spark, sf001).collect()} == want
