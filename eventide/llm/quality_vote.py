"""Quality of texts by a vote among the most similar labelled ones.

A text is described by three blocks of terms: its letter triples, its triples of character kinds, and how
far back each of its words occurred before.  A truncated singular value decomposition of labelled
texts gives latent dimensions.  The labelled vectors are broadcast, every document is compared
with all of them, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that vote, latent dimensions, voters for a document, and documents compared at a time.
SAMPLE_DOCS, DIMENSIONS, NEIGHBOURS, BLOCK_DOCS = 4000, 48, 15, 500
#: Character kinds that make up the style of a text; all other characters are one more.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\v\f", ".!?", ",;:", "'\"()-"]
LETTER_TERMS, STYLE_TERMS, DISTANCES = 512, (len(KINDS) + 1) ** 3, 24
BLOCKS = [slice(0, LETTER_TERMS), slice(LETTER_TERMS, LETTER_TERMS + STYLE_TERMS),
          slice(LETTER_TERMS + STYLE_TERMS, LETTER_TERMS + STYLE_TERMS + DISTANCES)]
PIECE_BYTES = 1 << 20

#: The kind of each byte; those beyond ASCII are letters, as a rule.
KIND_OF = np.array([next((i for i, kind in enumerate(KINDS) if chr(byte) in kind), len(KINDS)) if byte < 128 else 0
                    for byte in range(256)])
LOWER = np.array([byte + 32 if chr(byte) in KINDS[1] else byte for byte in range(256)])


def term_counts(text: str | None) -> np.ndarray:
    """How often the text has each term: letter triples, style triples, distances between equal words."""
    out, data = np.zeros(BLOCKS[-1].stop), (text or "").encode()
    words = data.split()
    if not words:
        return out
    for at in range(0, len(data), PIECE_BYTES):
        piece = np.frombuffer(data[at:at + PIECE_BYTES + 2], dtype=np.uint8)
        low, kind = LOWER[piece], KIND_OF[piece]
        triples = ((low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * 2654435761 >> 13) % LETTER_TERMS
        out[BLOCKS[0]] += np.bincount(triples, minlength=LETTER_TERMS)
        base = len(KINDS) + 1
        out[BLOCKS[1]] += np.bincount((kind[:-2] * base + kind[1:-1]) * base + kind[2:], minlength=STYLE_TERMS)
    numbers = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    order = np.argsort(codes, kind="stable")
    far = np.diff(order)[np.diff(codes[order]) == 0]
    out[BLOCKS[2]] = np.bincount(np.minimum(np.log2(far).astype(int) + 1, DISTANCES - 1), minlength=DISTANCES)
    out[BLOCKS[2].start] = len(numbers)  # words that occur for the first time
    return out


def damped(counts: np.ndarray) -> np.ndarray:
    """Counts of triples on a logarithmic scale; distances as shares of the words."""
    out = np.log1p(counts)
    out[:, BLOCKS[2]] = counts[:, BLOCKS[2]] / np.maximum(counts[:, BLOCKS[2]].sum(axis=1, keepdims=True), 1)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; empty ones stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Electorate:
    """Labelled texts in latent space."""

    weights: np.ndarray
    space: np.ndarray
    voters: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, seed: int = 3) -> Electorate:
        """From damped term counts and labels; the decomposition is found by subspace iteration."""
        weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 0.1
        weights[BLOCKS[2]] = 1.0
        model = cls(weights, np.eye(terms.shape[1]), np.empty(0), labels)
        rows = model.weighted(terms)
        basis = np.random.default_rng(seed).normal(size=(rows.shape[1], dimensions + 16))
        for _ in range(6):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
        model.space = (basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T)[:, :dimensions]
        model.voters = unit(rows @ model.space).astype(np.float32)
        return model

    def weighted(self, terms: np.ndarray) -> np.ndarray:
        return np.concatenate([unit((terms * self.weights)[:, block]) for block in BLOCKS], axis=1)

    def vote(self, terms: np.ndarray, neighbours: int) -> np.ndarray:
        """The similarity-weighted mean label of the nearest voters; 0 for a text like none of them."""
        near = unit(self.weighted(terms) @ self.space).astype(np.float32) @ self.voters.T
        k = min(neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64)
        return (weight * self.labels[best]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)


def fold_of(doc_id: Column, n: int) -> Column:
    """A fold for each document: the CRC-32 of its id as text, modulo ``n``; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n, F.lit(0))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text of ``doc_id, text_hash, label, text`` by its damped term counts."""
    for batch in batches:
        terms = [damped(term_counts(text.as_py())[None]).astype(np.float16).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(terms, pa.binary())], [*batch.schema.names[:-1], "terms"])


def learn_quality(texts: DataFrame, labels: DataFrame, sample_docs: int, dimensions: int) -> Electorate | None:
    """The vote of at most ``sample_docs`` labelled ``texts``, picked by a hash of their id; None if none is labelled."""
    hashed = texts.where("text IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    picked = (hashed.select("doc_id", "text_hash").join(known, "doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash").limit(sample_docs))
    # ``sample_docs`` bounds the rows that are broadcast, and those that come back.
    chosen = hashed.join(F.broadcast(picked), ["doc_id", "text_hash"]).select("doc_id", "text_hash", "label", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = (chosen.mapInArrow(describe, f"doc_id {id_type}, text_hash long, label double, terms binary")
            .dropDuplicates(["doc_id", "text_hash"]).orderBy("doc_id", "text_hash").collect())
    if not rows:
        return None
    terms = np.stack([np.frombuffer(row.terms, dtype=np.float16) for row in rows]).astype(np.float64)
    return Electorate.of(terms, np.array([row.label for row in rows]), dimensions)


def voted(shared, neighbours: int) -> Callable:
    """``doc_id, score`` for batches of ``doc_id, text``, by the broadcast voters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                terms = damped(np.stack([term_counts(text.as_py()) for text in part.column("text")]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.vote(terms, neighbours))],
                                                 ["doc_id", "score"])

    return run


def vote_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, cut: float = 0.3, sample_docs: int = SAMPLE_DOCS,
                 dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document of ``doc_id, text``.

    Learns from ``labels`` (``doc_id, quality``) outside fold 0, which is held out, on at most ``sample_docs``
    documents.  ``predicted`` is 1 from a score of ``cut`` on.  Null and empty texts resemble no
    other and score 0, as does everything without labels.  Labels that disagree on a document
    count with their mean; repeated rows are scored each; other columns are ignored.
    """
    texts, out = docs.select("doc_id", "text"), fold_of(F.col("doc_id"), folds) == 0
    model = learn_quality(texts.where(~out), labels.select("doc_id", "quality"), sample_docs, dimensions)
    if model is None:
        scored = texts.select("doc_id", F.lit(0.0).alias("score"))
    else:
        id_type = texts.schema["doc_id"].dataType.simpleString()
        shared = docs.sparkSession.sparkContext.broadcast(model)
        scored = texts.mapInArrow(voted(shared, neighbours), f"doc_id {id_type}, score double")
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))
