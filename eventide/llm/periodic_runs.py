"""Periodic runs of words, found with a dictionary of basic factors.

A run is a stretch of a text that repeats itself: its words recur ``period`` words later, it
holds at least two periods, and neither end can be moved outwards.  For each power of two
the dictionary names the stretches of that length, equal stretches by one number.  Where a name
recurs within twice its length, the distance is a possible period.  Names that recur at even,
short steps form arithmetic progressions, and only their ends propose periods to places
outside.  Each proposal is extended both ways by comparing names of falling length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import words_of

#: Shortest run, in words, and words that are searched together.
LEAST_WORDS, GROUP_WORDS = 12, 200_000


class FactorNames:
    """For each power of two: a name for every stretch of that length that recurs in its text, else -1.

    ``words`` numbers the words of all texts so that texts share no number; ``ends`` has the end of
    the text that each word belongs to.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        self.size, self.names = len(words), []
        at, key = np.arange(self.size), words
        while len(at):
            order = np.argsort(key, kind="stable")
            new = np.r_[True, np.diff(key[order]) != 0]
            again = ~(new & np.r_[new[1:], True])
            if not again.any():
                break
            name = np.full(self.size, -1, dtype=np.int32)
            name[at[order][again]] = np.cumsum(new)[again] - 1
            self.names.append(name)
            length = 1 << len(self.names) - 1
            at = np.flatnonzero(name >= 0)
            at = at[at + 2 * length <= ends[at]]
            at = at[name[at + length] >= 0]
            key = name[at].astype(np.int64) * self.size + name[at + length]

    def proposals(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of equal stretches from once to twice their length apart.

        Every run whose period lies in that range holds one of the pairs.
        """
        name, length = self.names[level], 1 << level
        at = np.flatnonzero(name >= 0)
        at = at[np.argsort(name[at], kind="stable")]
        spots = name[at].astype(np.int64) * (4 * self.size) + at
        # Steps of at most half the length are all equal: they make up one progression.
        close = np.diff(spots) * 2 <= length
        first, last = np.r_[True, ~close], np.r_[~close, True]
        ending = np.flatnonzero(last | np.r_[last[1:], True])
        low, high = np.searchsorted(spots, spots[ending] + length), np.searchsorted(spots, spots[ending] + 2 * length)
        one, two = np.repeat(ending, high - low), spread(low, high)
        opening = np.flatnonzero(first)
        low, high = (np.searchsorted(spots, spots[opening] - far, "right") for far in (2 * length, length))
        one, two = np.r_[one, spread(low, high)], np.r_[two, np.repeat(opening, high - low)]
        # Equal pairs that touch or overlap at one distance lie in one run: the first stands for them.
        pairs = np.unique((at[two] - at[one]) * (4 * self.size) + at[one])
        pairs = pairs[np.r_[True, np.diff(pairs) > length][:len(pairs)]]
        return pairs % (4 * self.size), pairs // (4 * self.size)

    def shared(self, one: np.ndarray, two: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are equal from places ``one`` and ``two`` on, or before them."""
        out = np.zeros(len(one), dtype=np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            name, length = self.names[level], 1 << level
            a, b = (one + out, two + out) if forward else (one - out - length, two - out - length)
            inside = (a >= 0) & (b < self.size)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            out += length * (inside & (name[a] >= 0) & (name[a] == name[b]))
        return out


def spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``low`` to ``high``, one range after the other."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def runs_in(words: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``least`` words, by start, then period."""
    factors, found = FactorNames(words, ends), [np.empty((3, 0), dtype=np.int64)]
    for level in range(len(factors.names)):
        place, period = factors.proposals(level)
        before = factors.shared(place, place + period, forward=False)
        length = before + factors.shared(place, place + period, forward=True) + period
        whole = length >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([place - before, length, period])[:, whole], axis=1))
    start, length, period = np.concatenate(found, axis=1)
    # The same stretch may also be found with multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def search_texts(least: int) -> Callable:
    """``doc_id, runs, collapsed`` for batches of ``doc_id, text``."""
    def judge(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
        sizes = np.array([len(words) for words in texts], dtype=np.int64)
        bounds = np.r_[0, np.cumsum(sizes)]
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, bounds[-1])
        codes += np.repeat(np.arange(len(texts)), sizes) * (len(numbers) + 1)
        start, length, period = runs_in(codes, np.repeat(bounds[1:], sizes), least)
        owner = np.searchsorted(bounds, start, "right") - 1
        # Words after the first period of a run go: +1 where they begin, -1 where they end.
        edges = (np.bincount(start + period, minlength=bounds[-1] + 1).astype(np.int64)
                 - np.bincount(start + length, minlength=bounds[-1] + 1))
        kept = np.cumsum(edges) == 0
        collapsed = []
        for words, low, high in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
            mask = kept[low:high]
            collapsed.append(b" ".join(words if mask.all() else [words[i] for i in np.flatnonzero(mask).tolist()]))
        rows = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(length), pa.array(period)],
                                          ["start", "length", "period"])
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        runs = pa.ListArray.from_arrays(pa.array(offsets), rows)
        return runs, pa.array(collapsed, pa.binary()).cast(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size, at = batch.column("doc_id"), [], 0, 0
            for i, text in enumerate(batch.column("text")):
                held.append(words_of(text.as_py()))
                size += len(held[-1])
                if size >= GROUP_WORDS or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([ids.slice(at, len(held)), *judge(held)], ["doc_id", "runs", "collapsed"])
                    held, size, at = [], 0, i + 1

    return run


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of each text of ``doc_id, text``, and the text without the repetitions.

    Returns ``doc_id, runs, collapsed``.  ``runs`` lists ``start, length, period`` in words for every
    run of at least ``least`` words, by start, then period.  ``collapsed`` has the words that no run
    holds after its first period, joined by one space.  A null or empty text has no run and
    collapses to an empty one.  Rows are judged each, also repeated ones; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search_texts(least), f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``find_runs`` in short: the longest run of each text, and digests of all runs and of the collapsed text.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.  The
    longest run is the first of its length, with the smallest period; without a run its columns are null.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shortness"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    length, period = -F.col("best.shortness"), F.col("best.period")
    return (find_runs(docs, least).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
