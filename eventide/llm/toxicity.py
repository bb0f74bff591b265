"""Toxicity from a string-kernel support vector machine over words.

The kernel compares two words by the letter triples they share in order, with gaps: a
triple counts ``DECAY ** span``, so inserted letters weaken a match but do not hide it.
The machine is fitted on labelled documents with Nystroem landmarks.  Since the kernel's
features are few, its landmarks fold into one weight for each triple, and scoring a word
costs the same for any number of landmarks.  A document scores as its worst word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECAY, MAX_SPAN = 0.7, 7
GAPS = [(i, j) for i in range(1, MAX_SPAN) for j in range(i + 1, MAX_SPAN)]
#: Letters with a code of their own; 0 is dropped, 1 is the edge of a word, 2 any other letter.
LETTERS = 61
#: Longer words are compared as if they had this length, so that padding does not hide an insult.
FULL_LENGTH = 14
#: Four or more characters with a space after each, which read as one word.
SPACED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")
#: Least log odds, against those of any document, of a word that may be an insult.
TELLING_ODDS = math.log(6)
#: Longer words, such as text without spaces, are read as all their runs of ``RUN`` characters.
LONGEST, RUN = 40, 5
#: Labelled documents to learn from, and how many of the clean ones show harmless words.
SAMPLE_DOCS, CLEAN_DOCS, LANDMARKS = 20_000, 500, 320
#: Words whose scores a task remembers.
MOST_WORDS = 100_000


class KernelFeatures:
    """The gapped letter triples of words, for an alphabet of up to ``LETTERS`` letters."""

    def __init__(self, words: Iterable[str]):
        letters = Counter(c for word in words for c in word if c.isalpha())
        self.codes = {c: i + 3 for i, (c, _) in enumerate(letters.most_common(LETTERS))}
        lengths = np.arange(FULL_LENGTH + 1)
        self.norms = np.sqrt(sum(np.maximum(lengths - j, 0) * DECAY ** (2 * j) for _, j in GAPS))
        self.norms[self.norms == 0] = 1.0

    def triples(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Words and triples with their weight, one gap pattern after the other."""
        text = " " + " ".join(words) + " "
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        known, place = np.unique(points, return_inverse=True)
        codes = np.array([1 if c == 32 else self.codes.get(chr(c), 2 * chr(c).isalpha()) for c in known])[place]
        space = points == 32
        owner = (np.cumsum(space) - 1)[codes > 0]
        codes = codes[codes > 0].astype(np.int64)
        edge = np.flatnonzero(codes == 1)
        # A word reaches from its opening space to its closing one, which also opens the next.
        last = np.repeat(np.append(edge[1:], len(codes) - 1), np.diff(np.append(edge, len(codes))))
        lengths = np.minimum(np.diff(edge) + 1, FULL_LENGTH)
        scale = 1 / self.norms[lengths]
        at = np.arange(len(codes))
        for i, j in GAPS:
            start = at[at + j <= last]
            start = start[owner[start] < len(words)]
            triple = codes[start] << 12 | codes[start + i] << 6 | codes[start + j]
            yield owner[start], triple, DECAY ** j * scale[owner[start]]

    def matrix(self, words: list[str], columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """``features(words) @ weights``, where ``columns`` has the row of each triple, else the last."""
        shape, counts = (len(words), len(weights)), np.zeros(len(words) * len(weights))
        for owner, triple, weight in self.triples(words):
            row = columns[triple]
            hit = row >= 0
            np.add.at(counts, owner[hit] * len(weights) + row[hit], weight[hit])
        return counts.reshape(shape) @ weights


class StringKernelSvm:
    """A weight for each letter triple; ``score`` is positive for words like the insults it learnt.

    ``insults`` and ``clean`` have the toxic and clean documents of each insult, which count for
    and against it.
    """

    def __init__(self, insults: dict[str, int], others: list[str], clean: dict[str, int], landmarks: int = LANDMARKS,
                 penalty: float = 1e-4, seed: int = 5):
        self.features = KernelFeatures(insults)
        self.low, self.high = 0.0, 1.0
        words = [*insults, *others]
        picked = np.random.default_rng(seed).permutation(len(others))[:landmarks // 4]
        ranked = sorted(insults, key=lambda word: (-insults[word], word))[:landmarks - len(picked)]
        marks = ranked + [others[i] for i in picked]
        # Triples of the landmarks, as rows of a dense matrix.
        parts = [(o, t, w) for o, t, w in self.features.triples(marks)]
        owner, triple, weight = (np.concatenate([np.broadcast_to(p[i], p[0].shape) for p in parts]) for i in range(3))
        used, row = np.unique(triple, return_inverse=True)
        dense = np.zeros((len(used), len(marks)))
        np.add.at(dense, (row, owner), weight)
        columns = np.full(1 << 18, -1)
        columns[used] = np.arange(len(used))
        values, vectors = np.linalg.eigh(dense.T @ dense)
        good = values > 1e-6 * values[-1]
        whiten = vectors[:, good] / np.sqrt(values[good])
        points = np.ones((len(words) + len(insults), int(good.sum()) + 1), dtype=np.float32)
        for i in range(0, len(words), 500):
            points[i:min(i + 500, len(words)), :-1] = self.features.matrix(words[i:i + 500], columns, dense) @ whiten
        points[len(words):] = points[:len(insults)]
        side = np.r_[np.ones(len(insults)), -np.ones(len(others) + len(insults))]
        harmless = np.array([clean.get(word, 0) / (clean.get(word, 0) + n) for word, n in insults.items()])
        cost = np.r_[(1 - harmless) * 0.5 / len(insults), np.full(len(others), 0.5 / max(1, len(others))),
                     harmless * 0.5 / len(insults)]
        # Newton steps on the squared hinge loss.
        plane, ridge = np.zeros(points.shape[1]), penalty * np.eye(points.shape[1])
        for _ in range(30):
            curve, slope = ridge.copy(), np.zeros(len(plane))
            for i in range(0, len(points), 20_000):
                rows, sign = points[i:i + 20_000].astype(float), side[i:i + 20_000]
                near = sign * (rows @ plane) < 1
                inner = rows[near] * cost[i:i + 20_000][near, None]
                curve += inner.T @ rows[near]
                slope += inner.T @ sign[near]
            new = np.linalg.solve(curve, slope)
            done, plane = np.allclose(new, plane, atol=1e-8), new
            if done:
                break
        self.weights = np.zeros(1 << 18)
        self.weights[used] = dense @ (whiten @ plane[:-1])
        self.bias = plane[-1]

    def score(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), self.bias)
        for owner, triple, weight in self.features.triples(words):
            out += np.bincount(owner, self.weights[triple] * weight, minlength=len(words))
        return out

    def calibrate(self, scores: np.ndarray, toxic: np.ndarray) -> None:
        """Finds the score that parts the two labels with the fewest errors."""
        order = np.argsort(scores)
        scores, toxic = scores[order], toxic[order]
        errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum((1 - toxic)[::-1])[::-1], 0]
        best = np.flatnonzero(errors == errors.min())
        ends = np.r_[scores[0] - 0.1, scores, scores[-1] + 0.1]
        gaps = ends[best + 1] - ends[best]
        cut = best[np.argmax(gaps)]
        self.low, self.high = (ends[cut] + ends[cut + 1]) / 2, max(0.1, float(np.std(scores)) / 4)

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((score - self.low) / self.high, -50, 50)))


def words_in(text: str | None) -> set[str]:
    """The words of a text, those written with spaces between their letters too; long ones as runs."""
    text = (text or "").lower()
    words = set(text.split())
    words.update("".join(run.split()) for run in SPACED.findall(text))
    for word in [word for word in words if len(word) > LONGEST]:
        words.remove(word)
        words.update(word[i:i + RUN] for i in range(len(word) - RUN + 1))
    return words


def each_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row ``doc_id, toxic, word`` for each distinct word of each text."""
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            words = [sorted(words_in(text)) for text in part.column("text").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words]), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), part.column("toxic").take(row),
                                              pa.array([word for w in words for word in w], pa.string())],
                                             ["doc_id", "toxic", "word"])


def word_judge(model: StringKernelSvm, most_words: int = MOST_WORDS) -> Callable[[pa.Array], list[float]]:
    """The highest score of a word for each text; texts without words get less than the bias.

    Scores of words seen are kept for later texts, up to ``most_words``, so memory does not grow with the texts.
    """
    known: dict[str, float] = {}

    def judge(texts: pa.Array) -> list[float]:
        worst = []
        for at in range(0, len(texts), 100):
            groups = [words_in(text) for text in texts.slice(at, 100).to_pylist()]
            new = list(set().union(*groups) - known.keys())
            if len(known) + len(new) > most_words:
                known.clear()
                new = list(set().union(*groups))
            for i in range(0, len(new), 5_000):
                known.update(zip(new[i:i + 5_000], model.score(new[i:i + 5_000]).tolist()))
            worst += [max(map(known.__getitem__, words), default=model.bias - 1.0) for words in groups]
        return worst

    return judge


def worst_words(model: StringKernelSvm) -> Callable:
    """``worst``, the highest score of a word, for each row of ``doc_id, text``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = word_judge(model)
        for batch in batches:
            worst = pa.array(judge(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), worst], ["doc_id", "worst"])

    return measure


def insults_of(groups: list[list[str]], least: int = 2) -> dict[str, int]:
    """Insults among the telling words of toxic documents, with how many have them.

    Near copies of a toxic document share its other words too, so being frequent is not enough.
    A word counts if no other word comes with it in most of its documents, or if it explains
    documents that more frequent insults leave open.
    """
    holders = defaultdict(set)
    for i, words in enumerate(groups):
        for word in words:
            holders[word].add(i)
    found = {}
    for word, docs in holders.items():
        with_it = Counter(other for i in docs for other in groups[i] if other != word)
        if len(docs) >= 5 and max(with_it.values(), default=0) <= 0.6 * len(docs):
            found[word] = len(docs)
    left = set(range(len(groups))).difference(*(holders[word] for word in found))
    names = sorted(holders, reverse=True)
    waiting = [(-len(holders[word]), i) for i, word in enumerate(names)]
    heapify(waiting)
    while waiting and -waiting[0][0] >= least:
        n, i = heappop(waiting)
        new = holders[names[i]] & left
        if len(new) < -n:
            heappush(waiting, (-len(new), i))
            continue
        found[names[i]] = len(holders[names[i]])
        left -= new
    return found


def labelled_sample(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``size`` labelled documents, each text once with its most frequent label.

    Documents are picked by id and a hash of their text, so no text is shuffled.
    """
    hashed = texts.where("text IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    picked = (hashed.select("doc_id", "text_hash").join(labels.where("toxic IS NOT NULL"), "doc_id")
              .groupBy("doc_id", "text_hash").agg(F.avg("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash").limit(size)
              .groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")))
    # ``size`` bounds the rows that are broadcast.
    return hashed.join(F.broadcast(picked), ["doc_id", "text_hash"]).select("doc_id", "text", "toxic")


def fit_toxicity(texts: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                 clean_docs: int = CLEAN_DOCS) -> StringKernelSvm | None:
    """Fits the model on at most ``sample_docs`` of the labelled ``texts``; none without both labels.

    All their words may be insults.  Every word of ``clean_docs`` clean ones stands for harmless words.
    """
    sample = labelled_sample(texts, labels, sample_docs).persist()
    id_type = sample.schema["doc_id"].dataType.simpleString()
    word_schema = f"doc_id {id_type}, toxic int, word string"
    each = sample.select("doc_id", "toxic", "text").mapInArrow(each_word, word_schema)
    n_toxic, n_clean = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not n_toxic or not n_clean:
        sample.unpersist()
        return None
    # One more document with the usual share of toxic ones keeps rare words from looking certain.
    base = n_toxic / (n_toxic + n_clean)
    odds = F.log((F.col("toxic") + base) / (F.col("clean") + 1 - base)) - math.log(base / (1 - base))
    counts = (each.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
              .withColumn("odds", odds).persist())
    telling = counts.where((F.col("toxic") >= 3) & (F.col("odds") >= TELLING_ODDS))
    groups = (each.where("toxic = 1").join(telling.select("word"), "word").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set("word")).alias("words")).orderBy("doc_id"))
    insults = insults_of([row.words for row in groups.collect()])
    clean = {row.word: row.clean for row in telling.where("clean > 0").select("word", "clean").collect()}
    if not insults:  # too few documents to tell: the best there are
        best = counts.where("toxic > 0").orderBy(F.desc("odds"), "word").limit(LANDMARKS // 4).collect()
        insults, clean = {row.word: row.toxic for row in best}, {row.word: row.clean for row in best}
    harmless = (sample.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(clean_docs)
                .select("doc_id", "toxic", "text").mapInArrow(each_word, word_schema).select("word").distinct()
                .join(counts.where("toxic <= clean"), "word", "left_semi"))
    others = sorted({row.word for row in harmless.collect()} - insults.keys())
    counts.unpersist()
    if not insults:  # no toxic document has a word
        sample.unpersist()
        return None
    model = StringKernelSvm(insults, others, clean)
    scored = (sample.select("doc_id", "text").mapInArrow(worst_words(model), f"doc_id {id_type}, worst double")
              .join(sample.select("doc_id", "toxic"), "doc_id").select("worst", "toxic").collect())
    sample.unpersist()
    model.calibrate(np.array([r.worst for r in scored]), np.array([r.toxic for r in scored]))
    return model


def remainder(doc_id: Column, n: int) -> Column:
    """A fold for each document: the CRC-32 of its id as text, modulo ``n``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n, F.lit(0))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document of ``doc_id, text``.

    Learns from ``labels`` (``doc_id, toxic``) outside fold 0, which is held out.  Null and empty
    texts have no word and score low; without labels of both kinds every score is 0.  Repeated rows
    are scored each; other columns are ignored.
    """
    texts, out = docs.select("doc_id", "text"), remainder(F.col("doc_id"), folds) == 0
    model = fit_toxicity(texts.where(~out), labels.select("doc_id", "toxic"))
    if model is None:
        return texts.select("doc_id", out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    worst = texts.mapInArrow(worst_words(model), f"doc_id {id_type}, worst double")
    away = F.greatest(F.least((F.col("worst") - float(model.low)) / float(model.high), F.lit(50.0)), F.lit(-50.0))
    score = 1 / (1 + F.exp(-away))
    return worst.select("doc_id", out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def keep_clean(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text the model does not call toxic."""
    model = fit_toxicity(docs.where(remainder(F.col("doc_id"), folds) != 0).select("doc_id", "text"),
                         labels.select("doc_id", "toxic"))
    if model is None:
        return docs
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = word_judge(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                worst = np.array(judge(part.column("text")))
                yield part.filter(pa.array(model.probability(worst) < 0.5))

    return docs.mapInArrow(keep, docs.schema).select(*columns)
