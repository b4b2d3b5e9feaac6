"""Passages that repeat themselves: maximal periodic runs of words.

A run is a stretch of words with smallest period q (words q apart are the same)
that is at least three periods long and that no neighbouring word continues. A
looping generator or a page of repeated boilerplate leaves such runs.

Runs are found through string synchronising sets. At scale t, a position is
selected when the window of t words that starts there, or t words later, has the
smallest hash among the windows from one to the other. The choice depends on the
next 2t words alone, so equal passages have equal selections, and a run whose
period lies between 1.5t and 3t holds two selected positions one period apart with
the same 2t words after them. Each such pair proposes its distance as a period, and
the words themselves are then compared in both directions to find the whole run.
Doubling the scale from 6 on covers every period.

Windows with a period up to a third of the scale would crowd the set and are left
out of the choice. What they hide are runs of small periods: those up to 8 are
found directly, larger ones at the scales before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import ship_package

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_SCALE = 6
DIRECT_PERIODS = range(1, 9)  # below 1.5 times the first scale
WORDS_AT_ONCE = 1 << 17

_LARGEST = np.uint64(2**64 - 1)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring windows to the hash of both (wrapping multiplication by odd constants)."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, _LARGEST)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def synchronising_set(windows: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Selected positions, given each window's hash and whether it is highly periodic."""
    hashes = np.where(periodic, _LARGEST, windows)
    lowest = _lowest(hashes, scale + 1)
    chosen = (lowest == hashes[:len(lowest)]) | (lowest == hashes[scale:])
    return np.flatnonzero(chosen & (lowest != _LARGEST))


def _proposals(chosen: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(period, position) of selected positions with equal contexts 1.5 to 3 scales apart, sorted."""
    periods, positions = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at, step = np.arange(len(chosen)), 0
    while len(at):
        step += 1
        at = at[at + step < len(chosen)]
        gap = chosen[at + step] - chosen[at]
        at, gap = at[gap < 3 * scale], gap[gap < 3 * scale]
        hit = (2 * gap >= 3 * scale) & (contexts[chosen[at]] == contexts[chosen[at + step]])
        periods.append(gap[hit])
        positions.append(chosen[at[hit]])
    period, position = np.concatenate(periods), np.concatenate(positions)
    order = np.lexsort((position, period))
    return period[order], position[order]


def _differs_from(words: np.ndarray, period: int, at: int) -> int:
    """First position from ``at`` on whose word differs from the one a period later (or has none)."""
    end, size = len(words) - period, 64
    while at < end:
        to = min(at + size, end)
        differs = words[at:to] != words[at + period:to + period]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, size = to, size * 2
    return end


def _direct_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """(start, end) of every stretch with this period that is at least ``MIN_PERIODS`` long."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[:len(words) - period] if len(words) > period else 0
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + period
    long_enough = ends - starts >= MIN_PERIODS * period
    return zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers, by start, then period."""
    found: dict[tuple[int, int], int] = {}  # a stretch keeps its smallest period, since periods come in ascending order
    for period in DIRECT_PERIODS:
        for stretch in _direct_runs(words, period):
            found.setdefault(stretch, period)
    scale, size = FIRST_SCALE, len(words)
    if 3 * scale * MIN_PERIODS <= 2 * size:
        one = _mix(words.astype(np.uint64), np.uint64(1))
        three = _mix(_mix(one[:-2], one[1:-1]), one[2:])
        windows = _mix(three[:-3], three[3:])
    while 3 * scale * MIN_PERIODS <= 2 * size:
        edges = np.zeros(size + 1, np.int64)
        for (start, end), period in found.items():
            if 3 * period <= scale <= end - start:
                edges[start] += 1
                edges[end - scale + 1] -= 1
        contexts = _mix(windows[:-scale], windows[scale:])
        chosen = synchronising_set(windows, np.cumsum(edges)[:len(windows)] > 0, scale)
        periods, positions = _proposals(chosen, contexts, scale)
        at = 0
        while at < len(periods):
            period, position = int(periods[at]), int(positions[at])
            stop = _differs_from(words, period, position)
            # Backwards, the same search runs over the reversed words.
            start = size - period - _differs_from(words[::-1], period, size - period - position)
            if stop + period - start >= MIN_PERIODS * period:
                found.setdefault((start, stop + period), period)
            last = int(np.searchsorted(periods, period, side="right"))
            at += max(1, int(np.searchsorted(positions[at:last], stop)))
        windows, scale = contexts, scale * 2
    return sorted((start, end - start, period) for (start, end), period in found.items() if end - start >= MIN_WORDS)


def runs_and_rest(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs and its words without the repetitions, joined by one space.

    Texts are searched together, with a word of its own after each: a stretch
    that reaches over such a word is shorter than two periods, so none is found.
    """
    numbers: dict[bytes, int] = {}
    parts, bounds, split = [], [0], [t.split() for t in texts]  # bytes.split cuts at ASCII white space only
    for i, words in enumerate(split):
        parts += [numbers.setdefault(w, len(numbers)) for w in words]
        parts.append(-1 - i)
        bounds.append(len(parts))
    runs = find_runs(np.array(parts, np.int64))
    at = 0
    for i, words in enumerate(split):
        own = []
        while at < len(runs) and runs[at][0] < bounds[i + 1]:
            own.append((runs[at][0] - bounds[i], *runs[at][1:]))
            at += 1
        if own:
            dropped = np.zeros(len(words), bool)
            for start, length, period in own:
                dropped[start + period:start + length] = True
            words = [w for w, drop in zip(words, dropped.tolist(), strict=True) if not drop]
        yield own, b" ".join(words)


def _search(texts: pa.Array) -> pa.Array:
    found, waiting, size = [], [], 0
    for i, text in enumerate(texts):
        waiting.append(text.as_py())
        size += len(waiting[-1])
        if size >= 6 * WORDS_AT_ONCE or i == len(texts) - 1:
            found += runs_and_rest(waiting)
            waiting, size = [], 0
    runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own, _ in found]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array([rest for _, rest in found], pa.binary())], ["runs", "collapsed"])


def find_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, runs (start and length in words, period), collapsed (the text with one period of each run).

    Words are cut at ASCII white space. Null, empty and blank texts have no runs
    and an empty ``collapsed``. Every row is searched by itself: repeated rows
    come back as often as given, ids may be null. Other columns are ignored. An
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    search = F.arrow_udf(_search, "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    found = docs.select(quoted(docs, id_col).alias("doc_id"), search(whole_text(quoted(docs, text_col)).cast("binary")).alias("found"))
    return found.select("doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; the first one of several. Null without runs."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = find_repetition(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all ``documents`` that repeat themselves."""
    return repetition_report(table(spark, data_dir, "documents"))
