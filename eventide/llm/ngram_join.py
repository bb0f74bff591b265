"""Similarity join of documents on their word n-grams.

Documents with equal n-gram sets are one node.  MinHash signatures are cut into bands, as
many and as long as the wanted recall needs; nodes that share a band are candidates and
make up families.  A family's full n-gram sets are then compared in blocks: a task gets two
blocks of a family and returns a row for each node, never one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import components
from eventide.llm.words import window_hashes, word_hashes, words_of
from eventide.session import job_dir, stored

BLOCK_NODES, MOST_HASHES = 512, 128


def choose_bands(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the longest bands with which ``most`` hashes reach the recall."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-grams; a shorter text is one n-gram, an empty one has none."""
    hashes = word_hashes(words_of(text))
    return np.unique(window_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def sign(n: int, bands: int, rows: int) -> Callable:
    """Adds to each document the key of its n-gram set and a hash for each band."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    offsets = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, keys, signed = batch.slice(at, 1000), [], []
                for text in part.column("text").to_pylist():
                    grams = ngram_set(text, n)
                    if not len(grams):
                        keys.append(None), signed.append([])
                        continue
                    lows = np.full(bands * rows, np.iinfo(np.uint64).max)
                    for i in range(0, len(grams), 2048):
                        np.minimum(lows, (grams[i:i + 2048] * factors + offsets).min(axis=1), out=lows)
                    keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                    signed.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63)
                                   for i, band in enumerate(lows.reshape(bands, rows))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(keys, pa.binary()),
                     pa.array(signed, pa.list_(pa.int64()))], ["doc_id", "text_hash", "node", "bands"])

    return run


def with_grams(n: int) -> Callable:
    """Puts the n-gram set in the place of the last column, the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text, n).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())],
                                             [*batch.schema.names[:-1], "grams"])

    return run


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(n > 1)  # the others are in one set only
    column = np.full(len(grams), -1)
    column[common] = np.arange(len(common))
    place = column[place]
    owner, place = owner[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(common), 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, len(common) - start)), dtype=np.float32)
        has[owner[low:high], place[low:high] - start] = 1
        shared += has @ has.T
    return shared


def compare(similarity: float) -> Callable:
    """For the nodes of two blocks: documents linked to each, and the smallest node it is connected with."""
    def family(rows: list[tuple]) -> Iterator[tuple[bytes, int, bytes]]:
        nodes, blocks, copies, sets = zip(*rows)
        sets = [np.frombuffer(s, dtype="<u8") for s in sets]
        sizes, shared = np.array([len(s) for s in sets]), shared_grams(sets)
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(linked, False)
        blocks = np.array(blocks)
        if blocks.min() != blocks.max():  # pairs within a block have a task of their own
            linked &= blocks[:, None] != blocks
        root = np.arange(len(nodes))  # nodes come sorted
        while True:
            new = np.where(linked, root, len(nodes)).min(axis=1, initial=len(nodes))
            new = np.minimum(root, new)
            new = new[new]
            if (new == root).all():
                break
            root = new
        for node, n, low in zip(nodes, (linked @ np.array(copies)).tolist(), root.tolist()):
            if n:
                yield node, n, nodes[low]

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["family", "low", "high", "node", "block", "copies", "grams"]).to_pydict()
        groups: dict[tuple, list] = {}
        for a, b, c, *rest in sorted(zip(*rows.values())):
            groups.setdefault((a, b, c), []).append(tuple(rest))
        found = [row for group in groups.values() if len(group) > 1 for row in family(group)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.binary()))],
                        ["node", "links", "root"])

    return run


def join_ngrams(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999,
                block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document of ``doc_id, text``.

    ``n_links`` counts the other documents whose ``n``-gram set has a Jaccard similarity of at
    least ``similarity``; ``class_id`` is the smallest id among the documents connected by such
    links.  Texts without words are linked to nothing.  Repeated rows count as documents, and a
    null id never names a class that has another.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "ngram-join")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long, node binary, bands array<long>"
    texts.mapInArrow(sign(n, *choose_bands(similarity, recall)), schema).write.parquet(f"{folder}/signed")
    signed = spark.read.schema(schema).parquet(f"{folder}/signed")

    worded = signed.where(F.col("node").isNotNull())
    # One row stands for the copies of a set; a null id only if none has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    counts = worded.groupBy("node").agg(F.count("*").alias("copies"), first.alias("first"))
    counts = counts.select("node", "copies", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("text_hash"))
    banded = worded.dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    near = banded.join(leaders.select("band", "b"), "band").where("node > b").select(F.col("node").alias("a"), "b").distinct()
    families = components(near).withColumnRenamed("root", "family")

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / block_nodes).cast("int").alias("blocks"))
    chosen = (families.join(sizes, "family").join(counts, "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    members = (chosen.alias("c").join(texts.alias("t"), (F.col("c.text_hash") == F.col("t.text_hash"))
                                      & F.col("c.first_id").eqNullSafe(F.col("t.doc_id")))
               .select("family", "node", "block", "blocks", "copies", "text")
               .mapInArrow(with_grams(n), "family binary, node binary, block int, blocks int, copies long, grams binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = (members.select("*", other).withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other")).dropDuplicates(["node", "low", "high"]))
    # Small families share a task; a pair of blocks of a large one has its own.
    bins = max(8, families.count() // 1000)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.xxhash64("family", "low", "high"))
    found = (paired.select(task.alias("task"), "family", "low", "high", "node", "block", "copies", "grams")
             .groupBy("task").applyInArrow(compare(similarity), "node binary, links long, root binary"))
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema(found.schema).parquet(f"{folder}/found")

    roots = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (counts.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    classes = nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = nodes.join(classes, "root").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed.select("doc_id", "node").join(known, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_distinct(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class; those without words all stay.

    Rows are told apart by a stored number, so ids may be null or repeated.  The row with the
    smallest id stays, one without an id only if no other row has one.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "distinct-rows")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"), "_row")
    first = join_ngrams(rows.select(key.alias("doc_id"), "text"), **options).where("doc_id = class_id")
    return rows.join(first.select("doc_id._row"), "_row", "left_semi").select(*docs.columns)
