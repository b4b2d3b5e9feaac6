"""Token counts under a unigram model, by dynamic programming over a trie of words.

A document's count is the sum over its words (whatever lies between white space)
of the number of pieces in the word's most likely segmentation. The vocabulary is
a public one whose file ranks its pieces by frequency; a piece's probability
follows from its rank by Zipf's law, so nothing is trained here.

The distinct new words of a batch are put in order, which walks them as a trie:
each word takes over the forward scores of the prefix it shares with the word
before it, and only its remaining characters are worked out. The count at each
word's end is kept for the rest of the task, up to a bound.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import ship_package

VOCABULARY = "piece_bpe_32k.model"
CACHED_WORDS = 500_000
# Longer words are counted anew: they hardly ever come again.
CACHED_LETTERS = 40
WORD_START = "▁"  # how the vocabulary marks a piece that begins a word


class UnigramCounter:
    """Counts pieces; a character outside the vocabulary costs one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.ends: dict = {}  # pieces spelt backwards, as nested dictionaries; None holds the score
        for piece, score in scores.items():
            node = self.ends
            for ch in reversed(piece):
                node = node.setdefault(ch, {})
            node[None] = score
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Work out the counts of new words."""
        before, best, count = "", [0.0], [0]
        for word in sorted(words):
            text = WORD_START + word
            shared = len(os.path.commonprefix((before, text)))
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "surrogatepass"))
                top, tokens = best[end - 1] + self.unknown * size, count[end - 1] + size
                node, at = self.ends, end
                while at > 0 and (node := node.get(text[at - 1])) is not None:
                    at -= 1
                    if None in node:
                        score = best[at] + node[None]
                        if score > top or score == top and count[at] + 1 < tokens:
                            top, tokens = score, count[at] + 1
                best.append(top)
                count.append(tokens)
            before = text
            self.counts[word] = count[-1]

    def count(self, texts: list[str]) -> list[int]:
        split = [t.split() for t in texts]
        new = {w for words in split for w in words if w not in self.counts}
        if len(self.counts) + len(new) > CACHED_WORDS:
            self.counts.clear()
            new = {w for words in split for w in words}
        self.add(new)
        found = [sum(map(self.counts.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_LETTERS:
                del self.counts[word]
        return found


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from the most frequent down."""
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))) or 1)
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


@lru_cache(maxsize=1)
def counter(vocabulary_file: str) -> UnigramCounter:
    """One counter per Python worker, kept between tasks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_file)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return UnigramCounter(zipf_scores([model.id_to_piece(i) for i in sorted(usable, key=model.get_score, reverse=True)]))


def tokens_in(text: Column, vocabulary_file: str) -> Column:
    """The number of tokens of a text column."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 1000):
            found += counter(vocabulary_file).count(texts.slice(at, 1000).to_pylist())
        return pa.array(found, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, tokens)`` for every row; null and empty texts have 0. Other columns are ignored."""
    ship_package(docs.sparkSession)
    return docs.select(quoted(docs, id_col).alias("doc_id"), tokens_in(whole_text(quoted(docs, text_col)), vocabulary_file).alias("tokens"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each of ``documents``, for budgets and mixing weights."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
