"""Removing passages that occur more than once, with sorted runs of suffixes.

A passage is a string of ``LENGTH`` bytes, or a number of words.  Words are compared by their
8-byte hashes, so either way passages are strings of one length.  Each has an anchor, the place
in its first half where the text's hash is lowest; equal strings have it at the same offset.
So only the suffixes at anchors are sorted, about one in a hundred.

1. Equal texts fall together.  Anchors whose next ``CORE`` bytes are unique in the corpus drop
   out by their hash.
2. Each task sorts the suffixes that are left, front-codes the run and sends it on by core.
3. Runs are merged; neighbours with a common core are compared to the left of the anchor as
   well, which gives the exact bytes that repeat.
4. Suffixes whose core is very common are not merged in one place: the passages with such an
   anchor are counted by their hash instead.
5. The texts are cut.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.suffix_runs import common_prefix, front_code, merge_runs
from eventide.llm.words import WORD_PATTERN, word_hashes, words_of
from eventide.session import delete_made, job_dir, release_shuffles

LENGTH = 400
#: Anchors with one core that are merged in one place; beyond, passages are counted by hash.
MOST_MERGED = 50_000
#: Shares into which the occurrences of one passage are dealt.
SALTS = 256
WORD = re.compile(WORD_PATTERN.encode())
#: Suffixes that a task sorts at once.
RUN_SIZE = 25_000


@dataclass(frozen=True)
class Passages:
    """The strings to compare: of ``LENGTH`` bytes or, if given, of so many ``words`` (two at least)."""

    words: int | None = None

    @property
    def length(self) -> int:
        return 8 * self.words if self.words else LENGTH

    @property
    def spread(self) -> int:
        return self.length // 2

    @property
    def core(self) -> int:
        return self.length - self.spread + 1

    def data(self, text: str) -> bytes:
        return word_hashes(words_of(text)).tobytes() if self.words else text.encode()

    def in_text(self, text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Bytes of ``text`` for spans of its ``data``: whole words with the space after them."""
        if not self.words or not spans:
            return spans
        starts = [word.start() for word in WORD.finditer(text)]
        starts[0] = 0
        starts.append(len(text))
        return [(starts[-(-start // 8)], starts[stop // 8]) for start, stop in spans]


def window_anchors(data: bytes, length: int, spread: int) -> np.ndarray:
    """Place of the anchor of each string of ``length`` bytes."""
    windows = len(data) - length + 1
    if windows < 1:
        return np.empty(0, dtype=np.int64)
    size = windows + spread - 1
    grams = np.ndarray((size,), dtype="<u8", buffer=data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The place in the low half makes the first of equal hashes the lowest.
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(size, dtype=np.uint64)
    width = 1
    while 2 * width <= spread:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < spread:
        low = np.minimum(low[:windows], low[spread - width:][:windows])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def find_anchors(passages: Passages) -> Callable:
    """``key, place, core`` for every anchor; ``core`` hashes the bytes that follow it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                owners, places, cores = [], [], []
                for i, text in enumerate(batch.column("text").slice(at, 500).to_pylist()):
                    data = passages.data(text)
                    found = np.unique(window_anchors(data, passages.length, passages.spread)).tolist()
                    owners += [at + i] * len(found)
                    places += found
                    cores += [xxhash.xxh3_64_intdigest(data[p:p + passages.core]) - (1 << 63) for p in found]
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owners, pa.int64())),
                                                  pa.array(places, pa.int64()), pa.array(cores, pa.int64())], ["key", "place", "core"])

    return run


def hash_passages(passages: Passages) -> Callable:
    """``key, start, digest`` of every passage whose anchor is one of the ``places`` of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*(batch.column(c) for c in ("key", "text", "places"))):
                data = passages.data(text.as_py())
                own = window_anchors(data, passages.length, passages.spread)
                starts = np.flatnonzero(np.isin(own, places.as_py()))
                digests = [xxhash.xxh3_128_digest(data[i:i + passages.length]) for i in starts.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(starts), pa.binary()), pa.array(starts, pa.int64()),
                                                  pa.array(digests, pa.binary())], ["key", "start", "digest"])

    return run


def counted_spans(hashed: DataFrame, length: int) -> DataFrame:
    """``key, start, stop`` of the passages whose ``digest`` occurs more than once.

    The occurrences of a passage are dealt into shares, and only its shares are told that it
    repeats, so no task gets all rows of a common one.
    """
    dealt = hashed.withColumn("share", F.pmod(F.xxhash64("key", "start"), F.lit(SALTS)))
    repeated = (dealt.groupBy("digest", "share").agg(F.count("*").alias("n"))
                .groupBy("digest").agg(F.sum("n").alias("n"), F.collect_list("share").alias("shares"))
                .where("n > 1").select("digest", F.explode("shares").alias("share")))
    return dealt.join(repeated, ["digest", "share"]).select("key", "start", (F.col("start") + length).alias("stop"))


RUN_SCHEMA = "part int, shared array<int>, rests array<binary>, lefts array<binary>, owners array<binary>"


def sorted_runs(parts: int, passages: Passages) -> Callable:
    """Sorts the suffixes at ``places`` of each text and splits the front-coded run by core.

    Suffixes that agree on both sides of the anchor become one, with all their owners.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], list[bytes]] = defaultdict(list)

        def flush() -> Iterator[pa.RecordBatch]:
            split = defaultdict(list)
            for suffix in sorted(held):
                split[xxhash.xxh3_64_intdigest(suffix[0][:passages.core]) % parts].append(suffix)
            for part, suffixes in split.items():
                shared, rests = front_code([right for right, _ in suffixes])
                row = {"part": part, "shared": shared, "rests": rests, "lefts": [left for _, left in suffixes],
                       "owners": [b"".join(held[suffix]) for suffix in suffixes]}
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
                    ("lefts", pa.list_(pa.binary())), ("owners", pa.list_(pa.binary()))]))
            held.clear()

        for batch in batches:
            for key, text, places in zip(*(batch.column(c) for c in ("key", "text", "places"))):
                data, key = passages.data(text.as_py()), key.as_py()
                for p in places.as_py():
                    left = data[max(0, p - passages.spread + 1):p][::-1]
                    held[data[p:p + passages.length], left].append(key + p.to_bytes(8, "little"))
                if len(held) > RUN_SIZE:
                    yield from flush()
        yield from flush()

    return run


def ranges_of(covered: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, covered, False]))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def repeated_offsets(rights: list[int], lefts: list[bytes], sizes: list[int], many: list[bool],
                     length: int, spread: int) -> list[list[tuple[int, int]]]:
    """For sorted suffixes with one core: how far before the anchor repeated strings begin, as ranges.

    ``rights`` has each suffix's common prefix with the one before.  A string that begins ``d``
    bytes before the anchor repeats if another suffix shares ``length - d`` bytes to the right
    and ``d`` to the left.  Suffixes that share so much to the right are neighbours; sorted by
    what is to the left, the best partner of each is a neighbour again.  So the work grows with
    the number of suffixes, not with that of their pairs.
    """
    if len(lefts) == 2 and not any(many):
        near, far = length - rights[1], common_prefix(*lefts)
        return [[(near, far)] if near <= far else []] * 2
    n, lengths = len(lefts), np.array([len(left) for left in lefts])
    bytes_of = np.frombuffer(b"".join(left.ljust(spread, b"\0") for left in lefts), dtype=np.uint8).reshape(n, spread)
    rank, right = np.empty(n, dtype=np.int64), np.array(rights)
    rank[sorted(range(n), key=lefts.__getitem__)] = np.arange(n)
    best_from = np.full((spread, n), -1)  # by d: bytes shared to the left with a suffix that shares enough to the right
    for level in np.unique(right[1:])[::-1]:
        cluster = np.cumsum(right < level)
        order = np.lexsort((rank, cluster))
        one, two = order[:-1], order[1:]
        differ = bytes_of[one] != bytes_of[two]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), spread)
        shared = np.minimum(shared, np.minimum(lengths[one], lengths[two]))
        shared[cluster[one] != cluster[two]] = -1
        best = np.full(n, -1)
        best[one] = shared
        best[two] = np.maximum(best[two], shared)
        best_from[length - level:] = best
    covered = best_from >= np.arange(spread)[:, None]
    for i in np.flatnonzero(many):
        covered[length - sizes[i]:lengths[i] + 1, i] = True
    return [ranges_of(covered[:, i]) for i in range(n)]


def merge_parts(passages: Passages) -> Callable:
    """``key, start, stop`` of the repeated bytes, from all runs with some cores."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["shared", "rests", "lefts", "owners"]).to_pylist()
        spans, group = [], []

        def close() -> None:
            if len(group) > 1 or group and len(group[0][3]) > 24:
                rights, sizes, lefts, owners = zip(*group)
                for ranges, who in zip(repeated_offsets(list(rights), list(lefts), list(sizes), [len(o) > 24 for o in owners],
                                                         passages.length, passages.spread), owners):
                    for near, far in ranges:
                        for i in range(0, len(who), 24):
                            place = int.from_bytes(who[i + 16:i + 24], "little")
                            spans.append((who[i:i + 16], place - far, place - near + passages.length))
            group.clear()

        for suffix, shared, run, place in merge_runs([(row["shared"], row["rests"]) for row in rows]):
            if shared < passages.core:
                close()
            group.append((shared, len(suffix), rows[run]["lefts"][place], rows[run]["owners"][place]))
        close()
        columns = zip(*spans) if spans else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["key", "start", "stop"])

    return run


def cut_texts(passages: Passages) -> Callable:
    """Removes ``spans`` from each text; a text with copies goes as a whole if it holds a passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text, copies, spans in zip(*(part.column(c).to_pylist() for c in ("text", "copies", "spans"))):
                    data = text.encode()
                    spans = passages.in_text(data, [(span["start"], span["stop"]) for span in spans or []])
                    if copies > 1 and len(passages.data(text)) >= passages.length:
                        spans = [(0, len(data))]
                    kept, end, removed = [], 0, 0
                    for start, stop in spans:
                        if start > end or not removed:
                            kept.append(data[end:start])
                            removed += 1
                        end = max(end, stop)
                    rest = b"".join(kept) + data[end:]
                    rows.append((len(data), len(data) - len(rest), removed, hashlib.sha256(rest).hexdigest(),
                                 rest.decode(errors="ignore")))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
                if rows:
                    yield pa.RecordBatch.from_arrays([part.column("key"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                     ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def text_key(text: str = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def distinct_cuts(docs: DataFrame, columns: tuple[str, ...], passages: Passages, most_merged: int) -> DataFrame:
    """``key`` and the chosen ``columns`` of ``cut_texts`` for each distinct text."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "suffix-dedup")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merges = 4 * parts
    texts = docs.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"))
    # Bucketed by key, the texts are shuffled once and joined twice.
    name = f"distinct_texts_{uuid.uuid4().hex}"
    (texts.dropDuplicates(["key"]).write.bucketBy(parts, "key").sortBy("key")
     .option("path", f"{folder}/texts").saveAsTable(name))
    distinct = spark.table(name)

    found = distinct.mapInArrow(find_anchors(passages), "key binary, place long, core long")
    found.write.parquet(f"{folder}/anchors")
    found = spark.read.schema(found.schema).parquet(f"{folder}/anchors")
    found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/cores")
    cores = spark.read.schema("core long, n long").parquet(f"{folder}/cores")
    release_shuffles(spark)  # those of the texts and anchors, which are stored
    common = cores.where(F.col("n") > most_merged).select("core")
    any_common = not common.isEmpty()
    # At most one anchor in ``most_merged`` names a common core, so their table is small.
    rare = found.join(F.broadcast(common), "core", "left_anti") if any_common else found
    places = rare.join(cores.select("core"), "core").groupBy("key").agg(F.collect_list("place").alias("places"))
    runs = distinct.join(places, "key").select("key", "text", "places").mapInArrow(sorted_runs(merges, passages), RUN_SCHEMA)
    spans = runs.groupBy("part").applyInArrow(merge_parts(passages), "key binary, start long, stop long")
    if any_common:
        places = (found.join(F.broadcast(common), "core", "left_semi")
                  .groupBy("key").agg(F.collect_list("place").alias("places")))
        hashed = distinct.join(places, "key").select("key", "text", "places").mapInArrow(
            hash_passages(passages), "key binary, start long, digest binary")
        hashed.write.parquet(f"{folder}/hashed")
        spans = spans.unionByName(counted_spans(spark.read.schema(hashed.schema).parquet(f"{folder}/hashed"), passages.length))
    spans = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    cuts = distinct.join(copies, "key").join(spans, "key", "left").select("key", "text", "copies", "spans").mapInArrow(
        cut_texts(passages), "key binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    cuts = cuts.select("key", *columns)
    cuts.write.parquet(f"{folder}/cuts")
    schema = cuts.schema
    spark.sql(f"DROP TABLE {name}")
    # The result is read from the cuts alone; the rest makes room for what follows.
    del texts, copies, distinct, found, cores, common, rare, places, runs, spans, cuts
    for part in ("texts", "anchors", "cores", "hashed"):
        delete_made(spark, f"{folder}/{part}")
    release_shuffles(spark)
    return spark.read.schema(schema).parquet(f"{folder}/cuts")


def cut_digests(docs: DataFrame, most_merged: int = MOST_MERGED) -> DataFrame:
    """What is left of each text of ``doc_id, text`` without the bytes of repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text``, where ``text`` is what stays, without
    halves of characters at a cut.  Every occurrence of a string
    of ``LENGTH`` bytes that occurs twice or more goes, in one text or several; texts are judged
    as given.  A null text counts as empty; repeated rows are copies like any other.
    """
    columns = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    return (docs.select("doc_id", text_key().alias("key")).join(distinct_cuts(docs, columns, Passages(), most_merged), "key")
            .select("doc_id", *columns[:-1], F.col("kept").alias("text")))


def cut_repeats(docs: DataFrame, words: int | None = None, most_merged: int = MOST_MERGED) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted anew.

    A passage has ``LENGTH`` bytes or, if given, so many ``words``, whatever the space between them.
    Halves of characters at a cut go too.  Null texts stay null.
    """
    # Packed into one column, the documents may have columns of any names.
    rows = docs.select(text_key().alias("key"), F.struct("*").alias("row"))
    new = rows.join(distinct_cuts(docs, ("kept",), Passages(words), most_merged), "key")
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    changed = {"text": text} | ({"n_chars": F.coalesce(F.length(text), F.lit(0)).cast("long")} if "n_chars" in docs.columns else {})
    return new.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
