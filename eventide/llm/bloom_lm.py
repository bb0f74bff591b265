"""Language-model scores from a log-frequency Bloom filter.

The filter holds each word pair of the training texts once for every power of two that its
count reaches.  A pair's count is read back by asking for one power after the other until
the filter says no.  A text is new, partly copied or a copy: its probability mixes models
that trust what follows a word to different degrees.  Pairs and words are counted in ranges
of their hash; the filter's parts and the word counts go to every worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import word_hashes, window_hashes, words_of
from eventide.session import job_dir

BITS, PROBES = 10, 4
#: Shares that word pairs have in a token's probability, and how likely a text follows each.
PAIR_SHARES, SHARE_ODDS = (0.0, 0.05, 0.3, 0.7, 0.97), (0.6, 0.1, 0.1, 0.1, 0.1)
END = np.array([0x5EED], dtype="<u8")
FLUSH = 6_000_000


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words, A-Z in lower case, and of one end."""
    return np.concatenate([word_hashes(words_of(text and text.encode().lower().decode())), END])


def pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; an end comes before the first."""
    return window_hashes(np.concatenate([END, hashes]), 2)


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, dtype=int)
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def count_parts(parts: int) -> Callable:
    """Counts words (kind 0) and pairs (kind 1) of ``text`` by range of their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], []), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, arrays in enumerate(held):
                if not arrays:
                    continue
                hashes, counts = np.unique(np.concatenate(arrays), return_counts=True)
                arrays.clear()
                edges = np.searchsorted(hashes, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
                for part, (h, c) in enumerate(zip(np.split(hashes, edges), np.split(counts.astype("<u4"), edges))):
                    yield pa.RecordBatch.from_pylist([{"kind": kind, "part": part, "hashes": h.tobytes(), "counts": c.tobytes()}],
                                                     pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())]))

        for batch in batches:
            for text in batch.column(0).to_pylist():
                hashes = tokens(text)
                held[0].append(hashes)
                held[1].append(pairs(hashes))
                size += len(hashes)
                if size > FLUSH:
                    yield from flush()
                    size = 0
        yield from flush()

    return run


def level_hashes(hashes: np.ndarray, level: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def spots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The bits of each hash in a filter of ``size`` bits."""
    step = (hashes >> np.uint64(17)) | np.uint64(1)
    for i in range(PROBES):
        yield (hashes + np.uint64(i) * step) % np.uint64(size)


def build_part(table: pa.Table) -> pa.Table:
    """Adds up a range; words stay as counts, pairs become a Bloom filter with ``BITS`` bits an entry."""
    kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
    hashes, counts = summed(*(np.concatenate([np.frombuffer(b.as_buffer(), dtype=t) for b in table[c]])
                              for c, t in (("hashes", "<u8"), ("counts", "<u4"))))
    if kind == 0:
        first, second = hashes.tobytes(), counts.astype("<u8").tobytes()
    else:
        levels = np.floor(np.log2(np.maximum(counts, 1))).astype(int)
        size = int(max(64, BITS * (levels + 1).sum()) + 7) // 8 * 8
        bits = np.zeros(size, dtype=bool)
        for level in range(levels.max(initial=-1) + 1):
            for spot in spots(level_hashes(hashes[levels >= level], level), size):
                bits[spot] = True
        first, second = np.packbits(bits, bitorder="little").tobytes(), b""
    return pa.table({"kind": pa.array([kind], pa.int32()), "part": pa.array([part], pa.int32()),
                     "first": pa.array([first], pa.binary()), "second": pa.array([second], pa.binary())})


class BloomModel:
    """Word counts and pair filters by range of hash."""

    def __init__(self, words: list[tuple[bytes, bytes]], filters: list[bytes]):
        self.hashes, counts = (np.concatenate([np.empty(0, dtype="<u8"), *(np.frombuffer(w[i], dtype="<u8") for w in words)])
                               for i in (0, 1))
        self.counts = counts.astype(np.float64)
        self.filters = [np.frombuffer(f, dtype=np.uint8) for f in filters]
        self.total, self.distinct = self.counts.sum(), len(self.counts)
        once, twice = (self.counts == 1).sum(), (self.counts == 2).sum()
        #: Taken off each word's count for the words that training texts lack.
        self.discount = once / (once + 2 * twice) if twice else 0.5

    def word_counts(self, hashes: np.ndarray) -> np.ndarray:
        if not self.distinct:
            return np.zeros(len(hashes))
        known, place = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, known), len(self.hashes) - 1)
        return np.where(self.hashes[at] == known, self.counts[at], 0.0)[place]

    def pair_counts(self, hashes: np.ndarray) -> np.ndarray:
        """The power of two at each pair's highest level in a row that the filter has; 0 without one."""
        counts, parts = np.zeros(len(hashes)), len(self.filters)
        order = np.argsort(hashes)
        edges = np.searchsorted(hashes[order], np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
        for bits, rows in zip(self.filters, np.split(order, edges)):
            level = 0
            while len(rows):
                keep = np.ones(len(rows), dtype=bool)
                for spot in spots(level_hashes(hashes[rows], level), 8 * len(bits)):
                    keep &= (bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                rows = rows[keep]
                counts[rows] = 2.0 ** level
                level += 1
        return counts

    def score(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, float, float]]:
        """Tokens, known tokens, and both log10 probabilities of each text."""
        if not texts:
            return
        flat, starts = np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])
        own = self.word_counts(flat)
        before = np.empty(len(flat))
        before[1:], ends = own[:-1], self.word_counts(END)[0]
        before[starts] = ends
        alone = (own + 0.1) / (self.total + 0.1 * (self.distinct + 1))
        both = np.minimum(self.pair_counts(np.concatenate([pairs(t) for t in texts])), np.minimum(own, before))
        kept = np.where(own > 0, own - self.discount, self.discount * self.distinct) / self.total if self.distinct else 1.0
        after = both / np.maximum(before, 1)
        logs = np.stack([np.add.reduceat(np.log10(share * after + (1 - share) * kept), starts) for share in PAIR_SHARES])
        logs += np.log10(SHARE_ODDS)[:, None]
        top = logs.max(axis=0)
        mixed = top + np.log10((10 ** (logs - top)).sum(axis=0))
        yield from zip(map(len, texts), np.add.reduceat((own > 0).astype(np.int64), starts).tolist(),
                       np.add.reduceat(np.log10(alone), starts).tolist(), mixed.tolist())


def fit_model(texts: DataFrame, parts: int) -> BloomModel:
    spark, folder = texts.sparkSession, job_dir(texts.sparkSession, "bloom-lm")
    counted = texts.mapInArrow(count_parts(parts), "kind int, part int, hashes binary, counts binary")
    built = counted.groupBy("kind", "part").applyInArrow(build_part, "kind int, part int, first binary, second binary")
    built.write.parquet(f"{folder}/model")
    rows = sorted(spark.read.parquet(f"{folder}/model").toLocalIterator(), key=lambda r: (r.kind, r.part))
    return BloomModel([(r.first, r.second) for r in rows if r.kind == 0], [r.first for r in rows if r.kind == 1])


def score_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text of ``doc_id, text``, learnt from those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; the base
    score takes each token alone.  A null text is an empty one: a single end.  The model takes
    about 12 bytes for each distinct word and ``BITS`` bits for each level of a word pair, on
    the driver and in every worker.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    model = fit_model(texts.where("not held_out").select("text"), parts)
    shared, total = spark.sparkContext.broadcast(model), int(model.total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = shared.value.score([tokens(text) for text in part.column("text").to_pylist()])
                n, known, alone, score = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                     pa.array([total] * len(n), pa.int64()), pa.array(alone, pa.float64()), pa.array(score, pa.float64())],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double")
