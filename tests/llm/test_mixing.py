"""Source mixing: the targets, the permutation, and the mix of small invented documents."""

import random

import numpy as np
import pytest

from tradesight.llm import mixing


def test_targets_stop_at_the_cap():
    assert mixing.share_out([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.share_out([10, 100, 190], [5, 2, 1]) == [30.0, 180.0, 90.0]
    assert mixing.share_out([10, 20, 270], [5, 2, 1]) == [30.0, 60.0, 210.0]
    assert mixing.share_out([0, 0], [5, 2]) == [0.0, 0.0] and mixing.share_out([], []) == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_meets_every_index_once(size):
    index = np.arange(size)
    first, other = (mixing.permute(index, np.full(size, size), np.full(size, key)) for key in (1, 2))
    assert sorted(first) == sorted(other) == index.tolist()
    assert size < 1000 or (first != other).mean() > 0.9


def test_shard_counts_follow_the_shares():
    shares = np.array([0.5, 0.3, 0.15, 0.05])
    drawn = np.array([mixing.draw_counts(i, 10, shares) for i in range(3000)])
    assert (drawn.sum(axis=1) == 10).all() and np.allclose(drawn.mean(axis=0), 10 * shares, atol=0.05)
    assert len({tuple(row) for row in drawn}) > 1


def make_docs(spark):
    pick = random.Random(2)
    rows = [(i, " \n".join("w" for _ in range(pick.randrange(300))), pick.choice(["hot"] * 6 + ["a", "Z", "é", None]), 7, 1) for i in range(900)]
    rows += [(2000, None, "a", 7, 1), (2001, " ", "empty", 7, 1), (None, "x y", "a", 7, 1), (None, "x y", "a", 7, 1), (2002, "w " * 30_000, "hot", 7, 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, row int, block int")


def test_mix_meets_its_targets(spark):
    rows, docs = make_docs(spark)
    got = mixing.words_taken(docs).collect()
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, mixing.share_out([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))]), strict=True))
    source_of = {r[0]: r[2] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.doc_id]
        assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source])) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 2 * mixing.BLOCK_WORDS for s in sizes)
    again = mixing.words_taken(docs.repartition(13)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_slots_hold_whole_blocks(spark):
    _, docs = make_docs(spark)
    _, mix = mixing.mix_sources(docs)
    slots = {}
    for r in mix.collect():
        slots.setdefault((r.shard, r.slot), []).append(r.words)
    filled = [sum(words) for words in slots.values()]
    assert max(filled) == mixing.BLOCK_WORDS and sum(f < mixing.BLOCK_WORDS for f in filled) <= 3 * 5
