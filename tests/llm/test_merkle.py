"""Row manifests against a plain build of the whole tree."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tradesight.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position int, changed_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """(root, siblings of each leaf from the bottom up), node by node."""
    ways, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for way, i in zip(ways, at, strict=True):
            pair = range(i // 2 * 2, min(i // 2 * 2 + 2, len(level)))
            way += [level[j] for j in pair if j != i]
        at = [i // 2 for i in at]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def expected(rows):
    """{doc_id: (leaf, subroot, root, siblings)}."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        members = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        leaves = [leaf(*r[:5]) for r in members]
        trees.append((members, leaves, *plain_tree(leaves)))
    root, tops = plain_tree([t[2] for t in trees])
    return {r[0]: (own, sub, root, way + top) for (members, leaves, sub, ways), top in zip(trees, tops, strict=True)
            for r, own, way in zip(members, leaves, ways, strict=True)}


def make_rows():
    pick = random.Random(4)
    langs = ["en"] * 37 + ["de"] * 9 + [None] * 5 + ["", "é", "z", "\U0001f600"]
    pick.shuffle(langs)
    return [(2**60 + i, pick.choice(["a", None]), lang, pick.choice([None, 10 + i]), pick.choice([None, "", "x é", "long " * 900]), "t", 1, None)
            for i, lang in enumerate(langs)]


def test_proofs_match_the_whole_tree(spark):
    rows = make_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "changed_chars", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    want = expected(rows)
    for height in (3, 12):  # several levels of small superblocks, and everything in one
        got = merkle.prove_rows(docs, received={"n_chars": "changed_chars"}, block_height=height).collect()
        assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == want and len(got) == len(rows)
        changed = {r[0] for r in rows if r[0] % 3 == 0 and r[3] is not None}
        assert {r.doc_id for r in got if r.folded_root != r.root} == changed
        for r in got:
            assert merkle.fold(r.leaf, r.way, r.proof) == r.root


def test_one_row_none_and_repeated_ones(spark):
    docs = spark.createDataFrame([(1, None, None, None, "a", "t", 1, None)], SCHEMA)
    (row,) = merkle.manifest_digests(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("") and row.verified
    assert merkle.manifest_digests(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "s", "en", 1, "a", "t", 1, None)] * 2 + [(7, "s", "en", 1, "b", "t", 1, None)], SCHEMA)
    rows = merkle.manifest_digests(twice).collect()
    assert len(rows) == 3 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
