"""Benchmark decontamination: training documents that hold test items.

The test items form a BM25 inverted index; every passage of every document is a
query against it. An item is retrieved when the passage reaches ``min_score`` of
the item's own score against itself. Passages are long enough, and overlap
enough, that each item fits whole into one of them; items of different length
classes get passages of their own.

Block-max WAND keeps this cheap. Posting lists are sorted by item and cut into
blocks that know their largest score. A first pass adds up, for each passage,
the most that its words could give any item; passages that cannot reach the
threshold are never searched. In the others the search skips to items, and
over blocks, that still can.

What is retrieved is then verified on the words themselves: the item as a whole
must share at least ``min_overlap`` of its five-word shingles with the passage,
and its question (all but the last sentence) and its answer (the last sentence)
each at least half of their words. One changed word breaks five shingles, which
would be most of a short question, so the two parts are not judged by shingles.

The index is built by Spark and sent to the tasks in shards of at most
``shard_items`` items, so what is broadcast has a fixed bound; more test items
mean more shards, each a search of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import ship_package

K1, B = 1.2, 0.75
MIN_SCORE, MIN_OVERLAP, MIN_ANSWER = 0.7, 0.8, 0.5
LEAST_PART = 3
SHINGLE_WORDS = 5
BLOCK_POSTINGS = 64
BLOCKS_AT_ONCE = 32
SHARD_ITEMS = 5000
LEAST_STEP = 8
_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
LEAK = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def shingles(words: list, size: int = SHINGLE_WORDS) -> set[tuple]:
    """All runs of ``size`` words; a shorter text is one run."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before the last sentence that has any, and of that sentence; one sentence is both.

    A last sentence of fewer than ``LEAST_PART`` words belongs to the one before, and
    so short a question to its answer: a single changed word would be most of it.
    """
    parts = [w for w in map(words_of, _SENTENCE_END.split(text)) if w]
    while len(parts) > 1 and len(parts[-1]) < LEAST_PART:
        last = parts.pop()
        parts[-1] = parts[-1] + last
    question = [w for part in parts[:-1] for w in part]
    if len(question) < LEAST_PART:
        whole = [w for part in parts for w in part]
        return whole, whole
    return question, parts[-1]


@dataclass
class Postings:
    """One word's items in order, with the share of the item's own score that the word gives."""

    items: list[int]
    shares: list[float]
    block_ends: list[int]  # last item of each block
    block_most: list[float]
    most: float


class LengthClass:
    """The postings of items of similar length, and the passages that suit them.

    A passage is two steps long, and a step is as long as the longest item, so
    every item fits whole into one. Short items thus meet short passages, whose
    words can't add up to much by chance.
    """

    def __init__(self, step: int, shares: dict[int, dict[int, float]], n_words: int):
        """``shares``: by item, what share of its own score each of its words gives."""
        lists: dict[int, list[tuple[int, float]]] = {}
        for item in sorted(shares):
            for word, share in shares[item].items():
                lists.setdefault(word, []).append((item, share))
        self.step, self.end = step, max(shares) + 1
        self.postings = {word: self._blocks(pairs) for word, pairs in lists.items()}
        self.most = np.zeros(n_words + 1)  # the last entry, also reached as -1, is for words that no item has
        spread = -(-len(shares) // BLOCKS_AT_ONCE)
        self.block_most = np.zeros((n_words + 1, -(-len(shares) // spread)), np.float32)
        for place, item in enumerate(sorted(shares)):
            words = list(shares[item])
            self.most[words] = np.maximum(self.most[words], list(shares[item].values()))
            block = self.block_most[:, place // spread]
            block[words] = np.maximum(block[words], list(shares[item].values()))

    @staticmethod
    def _blocks(pairs: list[tuple[int, float]]) -> Postings:
        items, shares = [i for i, _ in pairs], [s for _, s in pairs]
        cuts = range(0, len(items), BLOCK_POSTINGS)
        return Postings(items, shares, [items[min(c + BLOCK_POSTINGS, len(items)) - 1] for c in cuts],
                        [max(shares[c:c + BLOCK_POSTINGS]) for c in cuts], max(shares))

    def passages(self, numbers: np.ndarray, min_score: float) -> Iterator[tuple[list[int], set[int]]]:
        """The passages whose words could lift some item to the threshold, with those words."""
        least = min_score - 1e-5
        most = self.most[numbers]
        sums = np.add.reduceat(most, np.arange(0, len(numbers), self.step))
        if (sums + np.r_[sums[1:], 0]).max() < least:
            return
        # The same by blocks of items, with each step's distinct words.
        places = np.flatnonzero(most)
        steps, words = np.divmod(np.unique(places // self.step * len(self.most) + numbers[places]), len(self.most))
        used, starts = np.unique(steps, return_index=True)
        by_block = np.zeros((len(sums) + 1, self.block_most.shape[1]), np.float32)
        by_block[used] = np.add.reduceat(self.block_most[words], starts, axis=0)
        for k in np.flatnonzero((by_block[:-1] + by_block[1:]).max(axis=1) >= least):
            passage = numbers[k * self.step:(k + 2) * self.step].tolist()
            yield passage, set(passage) - {-1}

    def retrieve(self, words: set[int], min_score: float) -> list[tuple[int, float]]:
        """All items that score at least ``min_score`` for these words, by block-max WAND."""
        found, least = [], min_score - 1e-9
        cursors = [[p.items[0], 0, p] for p in map(self.postings.get, words) if p]
        while cursors:
            cursors.sort(key=itemgetter(0))
            bound, pivot = 0.0, -1
            for k, (_, _, p) in enumerate(cursors):
                bound += p.most
                if bound >= least:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, skip_to = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else self.end
            for _, _, p in cursors[:pivot + 1]:
                block = bisect_left(p.block_ends, item)
                if block < len(p.block_ends):
                    bound += p.block_most[block]
                    skip_to = min(skip_to, p.block_ends[block] + 1)
            if bound >= least:
                score = 0.0
                for _, at, p in cursors[:pivot + 1]:
                    at = bisect_left(p.items, item, at)
                    if at < len(p.items) and p.items[at] == item:
                        score += p.shares[at]
                if score >= least:
                    found.append((item, score))
                skip_to = item + 1
            skip_to = max(skip_to, item + 1)
            left = []
            for _, at, p in cursors[:pivot + 1]:
                at = bisect_left(p.items, skip_to, at)
                if at < len(p.items):
                    left.append([p.items[at], at, p])
            cursors = left + cursors[pivot + 1:]
        return found


class ItemIndex:
    """BM25 index of some test items, searched with block-max WAND."""

    def __init__(self, item_ids: list[int], texts: list[str], n_items: int, mean_words: float, document_counts: dict[str, int],
                 min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP, min_answer: float = MIN_ANSWER):
        self.item_ids, self.min_score, self.min_overlap, self.min_answer = item_ids, min_score, min_overlap, min_answer
        by_length: dict[int, list[int]] = {}
        self.words: dict[str, int] = {}
        self.questions, self.answers, self.wholes = [], [], []
        shares: list[dict[int, float]] = []
        for item, text in enumerate(texts):
            words = words_of(text)
            numbers = [self.words.setdefault(w, len(self.words)) for w in words]
            by_length.setdefault(max(LEAST_STEP, 1 << (len(words) - 1).bit_length()), []).append(item)
            scores = {}
            for word in set(words):
                n = document_counts[word]
                tf = words.count(word)
                idf = np.log1p((n_items - n + 0.5) / (n + 0.5))
                scores[word] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean_words))
            own = sum(scores.values())
            shares.append({self.words[word]: float(score / own) for word, score in scores.items()})
            question, answer = question_and_answer(text)
            self.wholes.append(shingles(numbers))
            self.questions.append({self.words[w] for w in question})
            self.answers.append({self.words[w] for w in answer})
        self.parts = [LengthClass(step, {item: shares[item] for item in items}, len(self.words)) for step, items in sorted(by_length.items())]

    def leaks(self, text: str) -> list[dict]:
        """The test items that this text holds, each with its best passage's figures."""
        words = words_of(text)
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        found: dict[int, tuple] = {}
        for part in self.parts if len(numbers) else ():
            for passage, known in part.passages(numbers, self.min_score):
                self._verify(passage, known, part.retrieve(known, self.min_score), found)
        return [dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), (self.item_ids[i], *x), strict=True))
                for i, x in sorted(found.items())]

    def _verify(self, passage: list[int], known: set[int], retrieved: list[tuple[int, float]], found: dict[int, tuple]) -> None:
        """Keep the retrieved items that are in the passage, question and answer alike."""
        seen: dict[int, set] = {}
        for item, score in retrieved:
            size = min(SHINGLE_WORDS, len(next(iter(self.wholes[item]))))
            if size not in seen:
                seen[size] = shingles(passage, size)
            whole = len(self.wholes[item] & seen[size]) / len(self.wholes[item])
            question = len(self.questions[item] & known) / len(self.questions[item])
            answer = len(self.answers[item] & known) / len(self.answers[item])
            if whole >= self.min_overlap and min(question, answer) >= self.min_answer:
                found[item] = max(found.get(item, (0.0,)), (score, question, answer))


def item_indexes(items: DataFrame, shard_items: int = SHARD_ITEMS, **limits: float) -> list[ItemIndex]:
    """The index over all test items, in shards. Items without words can't be found and are left out.

    Word statistics cover all items. Only one shard's items pass through the
    Spark driver at a time, with the counts of their own words.
    """
    usable = items.select(quoted(items, "item_id").cast("long").alias("item_id"), whole_text(quoted(items, "text")).alias("text")).where(
        F.col("item_id").isNotNull()).distinct()

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t.as_py()) for t in texts], pa.list_(pa.string()))

    worded = usable.withColumn("words", split("text")).where(F.size("words") > 0)
    n_items, mean_words = worded.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    counts = worded.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    shards = -(-n_items // shard_items)
    found = []
    for shard in range(shards):
        mine = worded.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        rows = mine.select("item_id", "text").orderBy("item_id", "text").collect()
        own = mine.select(F.explode("words").alias("word")).distinct()
        found.append(ItemIndex([r[0] for r in rows], [r[1] for r in rows], n_items, mean_words,
                               {r[0]: r[1] for r in counts.join(own, "word").collect()}, **limits))
    return found


def leaks_in(text: Column, index: ItemIndex) -> Column:
    """An array of the test items held by a text column, with their scores and overlaps."""

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.leaks(t.as_py()) for t in texts], pa.list_(pa.struct([
            ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])))

    return search(text)


def find_leaks(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """``(row, leaks)``: every input row, whole, with the test items that its text holds.

    Null texts are empty and hold none; repeated rows and repeated items come back
    as often as given, equal items once. Without test items ``leaks`` is empty.
    """
    ship_package(docs.sparkSession)
    text = whole_text(quoted(docs, "text"))
    found = [leaks_in(text, index) for index in item_indexes(items, **limits)]
    return docs.select(F.struct(*[quoted(docs, c).alias(c) for c in docs.columns]).alias("row"),
                       F.concat(*found).alias("leaks") if found else F.array().cast(LEAK).alias("leaks"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows that hold no test item, with all their columns."""
    return find_leaks(docs, items).where(F.size("leaks") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it holds."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
