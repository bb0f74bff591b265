"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Documents are numbered within their length, the longest first.  Each length in turn
takes the smallest gaps that still hold it (its successors among the open sequences),
its documents fill them in order of rank, the gaps shrink, and the next length follows.
Documents of one length are interchangeable, and so are sequences with one gap, so the
sweep handles runs of them.  Its table has a row for each run, and their number depends
on the capacity, not on the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.bpe import encoder
from eventide.session import job_dir

PIECES = "piece int, start long, length long, ids_crc32 long, part int, place long"


def cut_texts(vocabulary: str, end_id: int, capacity: int, id_type: pa.DataType) -> Callable:
    """Tokenises ``doc_id, text`` and cuts what is longer than ``capacity``; the first piece is the shorter one."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = encoder(vocabulary).encode, Counter(), TaskContext.get().partitionId()
        for batch in batches:
            owners, rows = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text).tobytes() + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    owners.append(i)
                    rows.append((piece, start, length, crc, part, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            if rows:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)).cast(id_type), *columns],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return cut


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Packs ``counts[length]`` documents of each length, the longest first.

    Returns runs ``(length, first, n, sequence, each, offset)``: documents ``first`` to
    ``first + n - 1`` of that length go to the sequences from ``sequence`` on, ``each`` to
    a sequence, from ``offset`` on.
    """
    open_gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, how many)
    sizes: list[int] = []  # the gaps that exist, sorted
    runs, sequences = [], 0

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_gaps:
                open_gaps[gap] = []
                insort(sizes, gap)
            open_gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = open_gaps[gap].pop()
                if not open_gaps[gap]:
                    del open_gaps[gap], sizes[at]
            else:
                gap, first = capacity, sequences
                n = -(-(total - placed) // (capacity // length))
                sequences += n
            each = gap // length
            full, over = divmod(min(total - placed, n * each), each)
            for start, many, docs in ((first, full, each), (first + full, 1, over)):
                if many and docs:
                    runs.append((length, placed, many * docs, start, docs, capacity - gap))
                    placed += many * docs
                    keep(gap - docs * length, start, many)
            used = full + bool(over)
            keep(gap, first + used, n - used)
    return runs


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document of ``doc_id, text`` lies in the packed sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A document is
    its token ids and ``end_id``; a null text counts as empty.  Repeated rows are packed once
    each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {PIECES}"
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(texts.schema["doc_id"].dataType.simpleString(), pa.string())
    folder = job_dir(spark, "best-fit")
    texts.mapInArrow(cut_texts(vocabulary, end_id, capacity, id_type), schema).write.parquet(folder + "/pieces")
    pieces = spark.read.schema(schema).parquet(folder + "/pieces")  # texts are tokenised once

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit(counts, capacity) or [(0,) * 6],
                                 "length long, first long, n long, sequence long, each long, at long")
    before = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part"))
                                               - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    # One row a run of lengths: bounded by the capacity.
    placed = ranked.join(F.broadcast(runs), (ranked.length == runs.length) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("first") + F.col("n")))
    nth = F.col("rank") - F.col("first")
    return placed.select("doc_id", "piece", "start", ranked.length.alias("length"), "ids_crc32",
                         (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                         (F.col("at") + nth % F.col("each") * ranked.length).alias("offset"))
