"""A manifest that proves single rows: one hash tree per group of rows, joined under one root.

A row's leaf is the SHA-256 of its fields. Within a group the leaves stand in the
order of their ids; level by level, two neighbours become the hash of both (a last
one without neighbour: of itself) until one is left. The groups' tops, in the order
of their names, are joined the same way into the root. Whoever knows the root can
check a single row from the row and its siblings on the way up.

A tree is cut into superblocks of 2**height neighbouring leaves. On the way up each
block is reduced by one task to its top, and the tops are the nodes of the next,
far smaller table. On the way down, the nodes of each superblock meet the siblings
that lie outside it in one cogrouped call, which reduces the block again, joins the
inner and outer siblings to proofs and folds each row's leaf up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import numbered, quoted, table
from tradesight.session import ship_package, stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 12


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Hash of a row's fields, each as its length in UTF-8 bytes and its value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def reduce_block(nodes: list[str], height: int) -> list[list[str]]:
    """The block's levels from ``nodes`` up; the top level is the last."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def levels_above(members: int, height: int) -> int:
    """Levels that one superblock reduces, in a tree with this many nodes."""
    return min(height, (int(members) - 1).bit_length())


def siblings(levels: list[list[str]], at: int) -> tuple[str, list[str]]:
    """The way from node ``at`` to the block's top: which side each sibling is on (``-``: none) and the siblings."""
    way, found = [], []
    for level in levels[:-1]:
        other = at ^ 1
        if other < len(level):
            way.append("l" if other < at else "r")
            found.append(level[other])
        else:
            way.append("-")
        at //= 2
    return "".join(way), found


def fold(leaf: str, way: str, proof: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    rest = iter(proof)
    for side in way:
        leaf = digest(next(rest) + leaf if side == "l" else leaf + next(rest) if side == "r" else leaf)
    return leaf


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The stored tables (tree, position, digest, members) from ``nodes`` up to one node a tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.sort_values("position").iloc[0]
        levels = reduce_block(block.sort_values("position")["digest"].tolist(), levels_above(first["members"], height))
        blocks = -(-int(first["members"]) >> height)
        return pd.DataFrame([(first["tree"], int(first["position"]) >> height, levels[-1][0], blocks)], columns=block.columns)

    tables = [nodes]
    while (tables[-1].agg(F.max("members")).first()[0] or 0) > 1:
        below = tables[-1].select("tree", "position", "digest", "members")
        tables.append(stage(below.groupBy("tree", F.shiftright("position", height).alias("block")).applyInPandas(
            top, below.schema)))
    return tables


def _prove(nodes: DataFrame, outer: DataFrame, height: int, received: bool = False) -> DataFrame:
    """``nodes`` with way and proof up to the root, and what else ``outer`` says of each superblock's top.

    With ``received``, each row's received leaf is folded up to ``folded_root``.
    """
    handed = [c for c in outer.columns if c not in ("tree", "position", "way", "proof")]

    def block_proofs(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), above.iloc[0]
        levels = reduce_block(block["digest"].tolist(), levels_above(block["members"].iloc[0], height))
        ways = [siblings(levels, at) for at in range(len(block))]
        block["way"] = [way + above["way"] for way, _ in ways]
        block["proof"] = [[*inner, *above["proof"]] for _, inner in ways]
        for column in handed:
            block[column] = above[column]
        if received:
            block["folded_root"] = list(map(fold, block["received"], block["way"], block["proof"]))
        return block

    names = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema] + ["way string", "proof array<string>"]
                      + [f"{c} string" for c in handed] + ["folded_root string"] * received)
    inner = nodes.groupBy("tree", F.shiftright("position", height).alias("block"))
    return inner.cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(block_proofs, names)


def _proofs(tables: list[DataFrame], tops: DataFrame, height: int, received: bool = False) -> DataFrame:
    """Carry the proofs of each tree's top down to the first table."""
    for nodes in tables[-2:0:-1]:
        tops = stage(_prove(nodes.select("tree", "position", "digest", "members"), tops, height).drop("digest", "members"))
    return _prove(tables[0], tops, height, received)


def prove_rows(docs: DataFrame, fields: tuple[str, ...] = FIELDS, received: dict[str, str] | None = None, id_col: str = "doc_id",
               group_col: str = "lang", block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """One row per input row: doc_id, leaf, subroot, root, way, proof, folded_root.

    ``received`` names, for some fields, the columns with the values that arrived
    later; a row was changed on the way when folded_root differs from root.
    Rows without a group form one of their own, which comes first; null ids come
    first in their group. Rows repeated under one id stand in the order of their
    leaves. A lone row is its group's subroot, a lone group's subroot the root.
    An empty table gives an empty result. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    then = {f: quoted(docs, f) for f in fields}
    now = then | {f: quoted(docs, c) for f, c in (received or {}).items()}
    leaves = stage(docs.select(quoted(docs, id_col).alias("doc_id"), quoted(docs, group_col).cast("string").alias("tree"),
                               leaf_digest(list(then.values())).alias("digest"), leaf_digest(list(now.values())).alias("received")))
    # Ids travel as text, since pandas would read whole numbers with nulls among them as floats.
    placed = numbered(leaves, "tree", ["doc_id", "digest", "received"]).withColumn("doc_id", F.col("doc_id").cast("string"))
    trees = _climb(stage(placed), block_height)
    subroots = trees[-1].select(F.lit("root").alias("tree"), F.col("tree").alias("branch"), "digest")
    forest = _climb(stage(numbered(subroots, "tree", ["branch"])), block_height)
    root = forest[-1].select("tree", "position", F.lit("").alias("way"), F.array().cast("array<string>").alias("proof"), F.col("digest").alias("root"))
    tops = stage(_proofs(forest, root, block_height).select(
        F.col("branch").alias("tree"), F.lit(0).cast("long").alias("position"), "way", "proof", F.col("digest").alias("subroot"), "root"))
    return _proofs(trees, tops, block_height, received=True).select(
        F.col("doc_id").cast(leaves.schema["doc_id"].dataType), F.col("digest").alias("leaf"), "subroot", "root", "way", "proof", "folded_root")


def manifest_digests(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """What a manifest keeps of each row, with its proof as one digest, and whether the row as received is still the one it was."""
    return prove_rows(docs, received=received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all ``documents``."""
    return manifest_digests(table(spark, data_dir, "documents"))
