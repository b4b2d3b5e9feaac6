"""Near copies by SimHash: fingerprints compared exactly, tile against tile.

A fingerprint has 64 bits; a bit is set when more than half of the document's
word shingles have it set in their hash. Two fingerprints link when they differ
in at most ``radius`` bits.

Finding the links: cut the 64 bits into ``radius + 1`` segments. Fingerprints
within the radius agree on at least one segment, so only fingerprints that share
one have to meet, and none is missed. Those that share a segment are laid out in
blocks of bounded size. Each pair of blocks is one unit of work, which numpy
compares in tiles (exclusive-or, then bit counts), leaving out tile pairs whose
population counts differ by more than the radius. A crowded segment value thus
becomes many units instead of one large group. What leaves a unit is a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.operators.linking import connected_components
from tradesight.session import ship_package, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK_ROWS = 8192
TILE_ROWS = 1024

# For each byte value, its eight bits from the lowest up.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The unsigned fingerprint of one text; 0 when it has no words."""
    # bytes.lower changes A-Z only, and bytes.split cuts at ASCII white space only.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle_words else list(
        map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), np.uint64, len(grams))
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048).reshape(8, 256)
    ones = (by_byte @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(grams), bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    """The fingerprint as a long column (the same 64 bits, signed)."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words, seed) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position linked to each position."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_within(prints: np.ndarray, radius: int, tile_rows: int = TILE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints as a forest: each with the first one of its group."""
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order]
    left, right = [], []
    root = np.arange(len(prints))
    for a in range(0, len(prints), tile_rows):
        one = prints[a:a + tile_rows]
        most = int(counts[min(a + tile_rows, len(prints)) - 1]) + radius
        for b in range(a, len(prints), tile_rows):
            if counts[b] > most:
                break
            near = np.bitwise_count(one[:, None] ^ prints[None, b:b + tile_rows]) <= radius
            i, j = np.nonzero(near)
            i, j = i + a, j + b
            keep = i < j
            left.append(i[keep])
            right.append(j[keep])
        if sum(map(len, left)) > 1_000_000:  # fold dense groups as they come, so memory stays flat
            root = _roots(len(prints), np.concatenate([*left, np.arange(len(prints))]), np.concatenate([*right, root]))
            left, right = [], []
    root = _roots(len(prints), np.concatenate([*left, np.arange(len(prints))]), np.concatenate([*right, root]))
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def _compare_units(radius: int):
    """Compares the rows of each unit; rows arrive sorted by unit, units may share an Arrow batch."""

    def links(units: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        # Small units go through one comparison together: a link between two of them is as true as one inside.
        cuts = np.flatnonzero(np.diff(units)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(units)]
        src, dst, at = [], [], 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + TILE_ROWS, side="right")))
            a, b = links_within(prints[starts[at]:ends[to - 1]], radius)
            src.append(a)
            dst.append(b)
            at = to
        return pa.RecordBatch.from_pydict({
            "src": np.concatenate(src).view(np.int64), "dst": np.concatenate(dst).view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            units = np.concatenate([units, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if len(units):
                last = int(np.searchsorted(units, units[-1]))  # the last unit may go on in the next batch
                if last:
                    yield links(units[:last], prints[:last])
                    units, prints = units[last:], prints[last:]
        if len(units):
            yield links(units, prints)

    return compare


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(src, dst)`` between distinct fingerprints: a forest with the same components as all links.

    ``prints`` has one long column ``print`` without repeats.
    """
    widths = [64 // (radius + 1) + (i < 64 % (radius + 1)) for i in range(radius + 1)]
    offsets = [sum(widths[:i]) for i in range(radius + 1)]
    segments = F.array(*[F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("print", o).bitwiseAND(
        F.lit((1 << w) - 1)).alias("value")) for i, (o, w) in enumerate(zip(offsets, widths, strict=True))])
    placed = prints.select("print", F.explode(segments).alias("s")).select("print", "s.segment", "s.value")
    crowds = placed.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).withColumn(
        "blocks", F.ceil(F.col("n") / block_rows).cast("int"))
    # A row of block b meets every block: it joins the units (b, x) and (x, b), written lower block first.
    met = placed.join(crowds, ["segment", "value"]).withColumn(
        "block", F.expr("cast(pmod(xxhash64(print), blocks) as int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    units = met.select(F.xxhash64("segment", "value", F.least("block", "other"), F.greatest("block", "other")).alias(
        "unit"), "print")
    links = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _compare_units(radius), "src long, dst long")
    return links.distinct()


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, print, component_id)`` for every row; component_id is the smallest doc_id reachable over links.

    Null and empty texts, and texts of white space only, have fingerprint 0 and
    link like any other. Rows that share a fingerprint are one node, so large
    groups of copies add no work. Repeated rows come back as often as given; a
    null id never names a component unless no other id is in it. Other columns
    are ignored. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    prints = stage(docs.select(quoted(docs, id_col).alias("doc_id"),
                               fingerprint_of(whole_text(quoted(docs, text_col)), shingle_words).alias("print")))
    nodes = stage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(stage(near_links(nodes.select("print"), max_distance))).select(
        F.col("login").alias("print"), F.col("group_id").alias("group"))
    named = nodes.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    ids = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(ids, "group").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose id names their component: one document of each group of near copies stays.

    A row without an id stays, and so does an id that is repeated with other
    texts when one of them is the one to keep.
    """
    marked = near_copies(docs, shingle_words, max_distance, id_col, text_col)
    gone = marked.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")).where(~F.col("stays"))
    return docs.join(gone, quoted(docs, id_col) == gone["id"], "left_anti")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all ``documents``, with each document's fingerprint in hexadecimal."""
    found = near_copies(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
