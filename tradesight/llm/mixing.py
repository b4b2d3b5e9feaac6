"""A training mix in which every source holds its share of the words.

Each source's texts are laid end to end and cut into blocks of a fixed number of
words. The mix is made of shards with a fixed number of slots, one block each. Every
shard draws how many of its slots go to which source, from a multinomial
distribution. A source's slots are numbered through all shards; the number goes
through a pseudorandom permutation of the source's block indexes, and the slot takes
the block it meets there. When all blocks are used up, the next round uses another
permutation, so a source repeats evenly.

Blocks and slots meet in a join on (source, block), where each value occurs a few
times at most: a large source is spread over all tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import join_same, numbered, quoted, sum_before, table
from tradesight.session import ship_package, stage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
TASK_SLOTS = 1 << 18
MAX_SOURCES = 100_000
SEED = 42


def share_out(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Target of each source: the sum of all sizes by weight, none above ``max_repeats`` times its size.

    What a capped source leaves is shared by the others, by weight again.
    """
    targets, left, open_to = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_to:
        unit = left / sum(weights[i] for i in open_to)
        full = {i for i in open_to if max_repeats * sizes[i] <= unit * weights[i]}
        for i in full or open_to:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_to = open_to - full if full else set()
    return targets


def draw_counts(shard: int, slots: int, shares: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Slots of one shard for each source.

    The whole part of each source's expected slots is given to it; the slots left
    over are drawn from a multinomial distribution over the fractions. So shards
    stay random, and sources stay near their shares even in a small mix.
    """
    expected = slots * shares
    counts = np.floor(expected).astype(np.int64)
    rest = np.clip(expected - counts, 0, None)
    left = slots - int(counts.sum())
    if left > 0:
        total = rest.sum()
        counts += np.random.default_rng([seed, shard]).multinomial(left, rest / total if total > 0 else shares / shares.sum())
    return counts


def _scramble(values: np.ndarray, key: np.ndarray) -> np.ndarray:
    mixed = (values + key) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` (0 to ``size`` - 1) in a pseudorandom permutation named by ``key``.

    Four Feistel rounds permute the numbers of the next even count of bits;
    whoever lands outside the size goes on until inside.
    """
    half = np.array([(max(int(s) - 1, 1).bit_length() + 1) // 2 for s in np.unique(size)], np.uint64)[np.unique(size, return_inverse=True)[1]]
    place, mask = index.astype(np.uint64), (np.uint64(1) << half) - np.uint64(1)
    size, key = size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(place))
    while len(todo):
        left, right = place[todo] >> half[todo], place[todo] & mask[todo]
        for turn in range(4):
            left, right = right, left ^ (_scramble(right, key[todo] + np.uint64(turn)) & mask[todo])
        place[todo] = (left << half[todo]) | right
        todo = todo[place[todo] >= size[todo]]
    return place.astype(np.int64)


def _permuted(index: Column, size: Column, key: Column) -> Column:
    def places(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    return F.pandas_udf(places, "long")(index, size, key)


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[tuple]:
    """(source, size, target) of every source, by code point with null last; the weights are dealt out in this order.

    One small row a source comes to the driver. Weights are for a list that people
    can read: more than ``MAX_SOURCES`` sources are refused.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to mix")
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(rows))], max_repeats)
    return [(r["source"], size, target) for r, size, target in zip(rows, sizes, targets, strict=True)]


def _slots(spark: SparkSession, blocks: np.ndarray, expected: np.ndarray, max_repeats: int) -> DataFrame:
    """(shard, slot, source_no, block): what every slot of the mix takes."""
    total = int(round(expected.sum()))
    shards = -(-total // SHARD_SLOTS)
    shares = expected / max(expected.sum(), 1e-300)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts = draw_counts(shard, min(SHARD_SLOTS, total - shard * SHARD_SLOTS), shares)
                drawn = np.flatnonzero(counts)
                yield pd.DataFrame({"source_no": drawn, "shard": shard, "n": counts[drawn], "place": (np.cumsum(counts) - counts)[drawn],
                                    "slots": counts.sum(), "blocks": blocks[drawn]})

    drawn = stage(spark.range(shards).mapInPandas(draw, "source_no long, shard long, n long, place long, slots long, blocks long"))
    # A shard's few rows become thousands of slots, so they are spread by the slots to come, not by their own size.
    numbers = sum_before(drawn, "source_no", "shard", "n", "earlier").repartition(total // TASK_SLOTS + 1, "shard", "source_no").withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    turn = (F.col("earlier") + F.col("i")) % F.col("blocks")
    again = F.floor((F.col("earlier") + F.col("i")) / F.col("blocks"))
    # A draw may ask for a few blocks more than the repeats allow; those slots stay empty.
    return numbers.where(again < max_repeats).select(
        "shard", _permuted(F.col("place") + F.col("i"), F.col("slots"), F.xxhash64(F.lit(SEED), "shard")).alias("slot"),
        "source_no", _permuted(turn, F.col("blocks"), F.xxhash64(F.lit(SEED), "source_no", again)).alias("block"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sized documents and the mix.

    Documents: row (a number of its own), doc_id, size (words), source_size, target.
    Mix: shard, slot, row, start and words (the passage of that document which
    the slot takes). The result depends on the rows alone, not on how they are
    stored or spread.

    Null and blank texts have no words and are in no slot; rows without a source
    form one of their own. Repeated rows are mixed one by one. An empty table
    gives an empty mix. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = F.coalesce(F.regexp_count(quoted(docs, text_col), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    sized = stage(docs.select(quoted(docs, id_col).alias("doc_id"), quoted(docs, source_col).alias("source"), words.alias("size")))
    sources = source_targets(sized, weights, max_repeats)
    names = spark.createDataFrame([(no, *row) for no, row in enumerate(sources)],
                                  f"source_no long, source {sized.schema['source'].dataType.simpleString()}, source_size long, target double")
    placed = stage(sum_before(numbered(join_same(sized, names, ["source"]).drop("source"), "source_no", ["doc_id", "size"]),
                              "source_no", "position", "size", "begin"))
    sizes, targets = (np.array([r[i] for r in sources], float) for i in (1, 2))
    blocks = np.ceil(sizes / block_words).astype(np.int64)
    slots = _slots(spark, blocks, np.where(sizes > 0, targets * blocks / np.maximum(sizes, 1), 0), max_repeats)
    # A document lies in every block that its words touch.
    touched = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))
    row = F.struct("source_no", "position").alias("row")
    pieces = placed.where(F.col("size") > 0).select(row, "source_no", "begin", "size", F.explode(touched).alias("block"))
    start = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size"))
    # Both sides come from few rows that were expanded; judged by those, one might be broadcast.
    mix = slots.join(pieces.select("row", "source_no", "block", start.alias("start"), (end - start).alias("words")).hint("merge"), ["source_no", "block"])
    return placed.select(row, "doc_id", "size", "source_size", "target"), mix.select("shard", "slot", "row", "start", "words")


def words_taken(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, beside its source's size and target."""
    placed, mix = mix_sources(docs, weights)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing mix over all ``documents``."""
    return words_taken(table(spark, data_dir, "documents"))
