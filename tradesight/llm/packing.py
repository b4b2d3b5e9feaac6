"""Packing tokenised documents into fixed-length training sequences.

Documents become token ids, closed by an end token; only those longer than a
sequence are cut. Packing then works on lengths alone, in groups of bounded size
that Spark deals out. Within a group a best-fit pass gives the first layout and a
local search improves it: between two sequences with room left it moves pieces,
exchanges one for one or two for one, whenever that makes the fuller one fuller
(the sum of squared fills rises), until the emptier ones run empty. Every sequence
with room left goes into the next round, which deals new and fewer groups, until one
group has seen all that is left. Where lengths are so awkward that most stay open
(all just over half a sequence, say), only the emptier half of each group goes on, as
the fuller half has least to gain. So no step holds more than a group of lengths in a
task, and the rounds are few.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache, reduce
from heapq import heapify, heappop, heappush
from itertools import combinations
from struct import pack as pack_bytes
from unicodedata import is_normalized

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import ship_package, stage

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 10_000
MOST_TASKS = 10_000
CACHED_WORDS = 600_000
# Longer runs without a blank, such as a line of Chinese, hardly ever come again.
CACHED_LETTERS = 40
TOKENIZER = "word_bpe_49k.json"


def as_bytes(ids: list[int]) -> bytes:
    return pack_bytes(f"<{len(ids)}I", *ids)


class _Letters(dict):
    """How the tokenizer's splitter writes each letter, by code point, as ``str.translate`` wants it."""

    def __init__(self, splitter):
        super().__init__()
        self.splitter = splitter

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.splitter.pre_tokenize_str(chr(code)))
        return self[code]


class WordTokens(dict):
    """Token ids (little-endian, 32 bits each) of text between blanks, kept for what was met, up to a bound.

    For tokenizers that ignore case and white space, and whose splitter keeps a run
    of letters in one part. Such runs go straight to the tokenizer's model; other
    text passes its normaliser and splitter first. Either way is far quicker than a
    full encoding, and gives the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.letters = _Letters(self.whole.pre_tokenizer)

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) <= CACHED_LETTERS and len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        if word.isalpha() and "Σ" not in word and is_normalized("NFC", word):  # the one letter whose lower case depends on its place
            lower = word.lower()
            return self[lower] if lower != word else self._model_ids(word.translate(self.letters))
        stem = word.rstrip(".,;:!?")
        if stem != word and stem.isalpha():  # a part with letters always ends where they do
            return self[stem] + self[word[len(stem):]]
        if any(s in word for s in self.special):
            return as_bytes(self.whole.encode(word, add_special_tokens=False).ids)
        clean = self.whole.normalizer.normalize_str(word) if word else ""
        return b"".join([self._model_ids(part) for part, _ in self.whole.pre_tokenizer.pre_tokenize_str(clean)])

    def _model_ids(self, part: str) -> bytes:
        return as_bytes([t.id for t in self.whole.model.tokenize(part)])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokens(path)


def token_ids(text: Column, tokenizer_file: str, end_token: int = END_TOKEN) -> Column:
    """The ids of a text column and the end token, as binary: 32-bit little-endian numbers."""
    end = as_bytes([end_token])

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokens = word_tokens(tokenizer_file)
        return pa.array([tokens.encode(t.as_py()) + end for t in texts], pa.binary())

    return encode(text)


def cut_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(piece_id, doc_id, piece, start, length, ids)``, stored in the shared folder.

    ``piece_id`` is unique for every stored piece, also where ids repeat or are null.
    """
    ship_package(docs.sparkSession)
    step = 4 * sequence_tokens
    whole = docs.select(quoted(docs, id_col).alias("doc_id"), token_ids(whole_text(quoted(docs, text_col)), tokenizer_file, end_token).alias("all"))
    pieces = whole.select("doc_id", "all", F.explode(F.sequence(F.lit(0), F.expr(f"cast((octet_length(all) - 1) div {step} as int)"))).alias("piece"))
    return stage(pieces.select(
        F.monotonically_increasing_id().alias("piece_id"), "doc_id", "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"),
        F.expr(f"cast(least({step}, octet_length(all) - piece * {step}) div 4 as bigint)").alias("length"),
        F.expr(f"substring(all, piece * {step} + 1, {step})").alias("ids")))


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Longest first, each piece into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_left(gaps, (lengths[piece], -1))
        if at < len(gaps):
            gap, where = gaps.pop(at)
            bins[where].append(piece)
        else:
            gap, where = room, len(bins)
            bins.append([piece])
        if gap > lengths[piece]:
            insort(gaps, (gap - lengths[piece], where))
    return bins


class _Offers:
    """What open bins could give away: for each number of tokens, the bins with one or two pieces of that length together.

    A bin's older offers stay listed when it changes, and are passed over when met.
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], fill: list[int], room: int):
        self.bins, self.lengths, self.fill = bins, lengths, fill
        self.listed: dict[int, list[tuple[int, int, int]]] = {}
        self.amounts = bytearray(room + 1)
        self.version = [0] * len(bins)

    def withdraw(self, b: int) -> None:
        self.version[b] += 1

    def renew(self, b: int) -> None:
        self.withdraw(b)
        # Pieces of one length are alike, so a bin of very many pieces has few different offers.
        count = Counter(self.lengths[p] for p in self.bins[b])
        pairs = {x + y for x, y in combinations(count, 2)} | {2 * x for x, n in count.items() if n > 1}
        for amount in pairs.union(count):
            heappush(self.listed.setdefault(amount, []), (self.fill[b], b, self.version[b]))
            self.amounts[amount] = 1

    def most(self, above: int, up_to: int) -> int:
        """The largest amount on offer in ``(above, up_to]``, or -1."""
        while (amount := self.amounts.rfind(1, above + 1, up_to + 1)) >= 0:
            offers = self.listed[amount]
            while offers and offers[0][2] != self.version[offers[0][1]]:
                heappop(offers)
            if offers:
                return amount
            self.amounts[amount] = 0
        return -1

    def take(self, amount: int) -> tuple[int, list[int]]:
        """The emptiest bin that offers this amount, and the pieces that make it up."""
        b = self.listed[amount][0][1]
        waiting: dict[int, int] = {}
        for p in self.bins[b]:
            if self.lengths[p] == amount:
                return b, [p]
        for p in self.bins[b]:
            if (other := waiting.get(amount - self.lengths[p])) is not None:
                return b, [other, p]
            waiting[self.lengths[p]] = p
        raise AssertionError("an offer outlived its pieces")


def improve(bins: list[list[int]], lengths: list[int], room: int, max_passes: int = 50) -> list[list[int]]:
    """Local search over all bins with room left; returns the bins that are left, none empty.

    The fullest open bin comes first. It takes one or two pieces of an emptier bin,
    for one of its own or for none, whichever fills most of its gap. Every step
    raises the sum of squared fills, so the search ends.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[p] for p in b) for b in bins]
    for _ in range(max_passes):
        offers = _Offers(bins, lengths, fill, room)
        queue = []
        for b in range(len(bins)):
            if 0 < fill[b] < room:
                offers.renew(b)
                queue.append((-fill[b], b))
        heapify(queue)
        changed = False
        while queue:
            before, a = heappop(queue)
            if fill[a] != -before or not bins[a]:
                continue
            offers.withdraw(a)
            while fill[a] < room and (step := _best_step(bins[a], lengths, room - fill[a], offers)):
                gain, out, amount = step
                b, into = offers.take(amount)
                bins[a] = [p for p in bins[a] if p != out] + into
                bins[b] = [p for p in bins[b] if p not in into] + ([] if out is None else [out])
                fill[a] += gain
                fill[b] -= gain
                offers.renew(b)
                heappush(queue, (-fill[b], b))
                changed = True
        if not changed:
            break
    return [b for b in bins if b]


def _best_step(a: list[int], lengths: list[int], gap: int, offers: _Offers) -> tuple[int, int | None, int] | None:
    """The exchange that fills most of ``a``'s gap: (tokens gained, piece out of a or None, tokens taken for it)."""
    best = None
    # Of equally long pieces one is tried.
    for given, out in {0: None, **{lengths[p]: p for p in a}}.items():
        taken = offers.most(given + (best[0] if best else 0), given + gap)
        if taken >= 0:
            best = (taken - given, out, taken)
            if best[0] == gap:
                break
    return best


def pack_group(lengths: list[int], room: int) -> list[list[int]]:
    return improve(best_fit(lengths, room), lengths, room)


def _packed(rows: pd.DataFrame, room: int) -> pd.DataFrame:
    """Sequences of one group, each named by its first piece.

    ``open`` marks those with room left, ``emptier`` the emptiest of them that
    together hold up to half of the group's pieces (always one, if any is open).
    """
    rows = rows.sort_values("piece_id", ignore_index=True)
    ids, lengths = rows["piece_id"].tolist(), rows["length"].tolist()
    found, seen = [], 0
    for fill, members in sorted((sum(lengths[p] for p in b), b) for b in pack_group(lengths, room)):
        emptier = fill < room and (seen == 0 or seen + len(members) <= len(ids) / 2)
        seen += len(members)
        at = 0
        for p in members:
            found.append((ids[p], lengths[p], ids[members[0]], at, fill < room, emptier))
            at += lengths[p]
    return pd.DataFrame(found, columns=["piece_id", "length", "sequence_id", "offset", "open", "emptier"])


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``(piece_id, sequence_id, offset)`` for stored pieces with ``piece_id`` and ``length``."""
    layout = "piece_id long, length long, sequence_id long, offset long, open boolean, emptier boolean"
    group_pieces = max(group_pieces, 2 * sequence_tokens)  # so that half a group holds any sequence
    full = pieces.where(F.col("length") >= sequence_tokens).select("piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done = [full]
    left = pieces.where(F.col("length") < sequence_tokens).select("piece_id", "length")
    count = left.count()
    while count:
        groups = -(-count // group_pieces)
        dealt = left.withColumn("group", F.expr(f"pmod(xxhash64(piece_id, {len(done)}), {groups})"))
        packed = stage(dealt.repartition(min(groups, MOST_TASKS), "group").groupBy("group").applyInPandas(lambda rows: _packed(rows, sequence_tokens), layout))
        again = F.lit(False)
        if groups > 1:
            sums = packed.agg(F.count_if("open"), F.count_if("emptier")).first()
            again, count = (F.col("open"), sums[0]) if sums[0] <= count / 2 else (F.col("emptier"), sums[1])
        else:
            count = 0
        done.append(packed.where(~again).select("piece_id", "sequence_id", "offset"))
        left = packed.where(again).select("piece_id", "length")
    return reduce(DataFrame.unionByName, done)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    Null and empty texts become the end token alone. Repeated rows are packed as
    often as given. Other columns are ignored. An empty table gives no sequence.
    """
    pieces = cut_pieces(docs, tokenizer_file, sequence_tokens, end_token, id_col, text_col)
    return pieces.join(pack(pieces, sequence_tokens), "piece_id").drop("piece_id")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens; each piece's ids appear as a checksum."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = cut_pieces(table(spark, data_dir, "documents"), tokenizer_file)
    told = pieces.select("piece_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return told.join(pack(pieces), "piece_id").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
