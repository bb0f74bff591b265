"""Quality rules from how public tokenizers split a text.

A text that a vocabulary cuts into unusually short tokens, that needs bytes for its
characters, or whose tokens are too uniform or too scattered is not prose of its
language.  What is usual is measured on the whole corpus, for each language and script.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import decomposition, name

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.bpe import encoder
from eventide.llm.words import window_hashes, word_hashes
from eventide.session import job_dir

SYMBOLS = b"#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What is usual in a script weighs as much as this many documents of the language.
SCRIPT_DOCS = 10
#: Languages of one script differ by about this share of what is usual in it.
APART = 0.15


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, n: int = 5) -> int:
    """Words in a run of ``n`` words that the text has twice or more."""
    windows = window_hashes(hashes, n)
    if len(windows) < 2:
        return 0
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    found = np.flatnonzero(np.isin(windows, twice))
    edges[found] += 1
    edges[found + n] -= 1
    return int((np.cumsum(edges) > 0).sum())


@cache
def parts_of_characters(vocabulary: str) -> np.ndarray:
    """Which ids are bytes that make no character on their own: what a vocabulary falls back to."""
    ranks = encoder(vocabulary).ranks
    parts = np.zeros(max(ranks.values()) + 1, dtype=bool)
    for token, i in ranks.items():
        try:
            token.decode()
        except UnicodeDecodeError:
            parts[i] = True
    return parts


@cache
def script_of_block(block: int) -> str:
    """Script of the last letter among 128 code points, as Unicode names it."""
    letters = map(chr, range(block * 128 + 127, block * 128 - 1, -1))
    return next((name(c).split(" ")[0] for c in letters if c.isalpha() and name(c, "") and not decomposition(c)), "")


def script(text: str | None) -> str:
    """The script that most characters of a text belong to; empty without letters."""
    if not text or text.isascii():
        return "LATIN" if text else ""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    blocks = np.bincount(points[points > 64] >> 7)
    sizes = Counter()
    for block in np.flatnonzero(blocks).tolist():
        sizes[script_of_block(block)] += int(blocks[block])
    return max(sizes, key=lambda s: (s != "", sizes[s], s), default="")


def entropy(ids: np.ndarray) -> float:
    """Shannon entropy of the tokens over its maximum for their number."""
    if len(ids) < 2:
        return 1.0
    ordered = np.sort(ids)
    n = np.diff(np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True]))
    return float(1 - (n * np.log(n)).sum() / (len(ids) * np.log(len(ids))))


def measure_texts(vocabulary: str) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, fallback = encoder(vocabulary).encode, parts_of_characters(vocabulary)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                data, ids = (text or "").encode(), encode(text)
                words = data.split()
                size = sum(map(len, words))
                chars = size - (len(data) - len(text)) if text else 0  # white space is single bytes
                rows.append((len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data),
                             repeated_words(word_hashes(words)), chars / max(1, len(ids)),
                             float(fallback[ids].mean()) if len(ids) else 0.0, entropy(ids), script(text)))
            types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES) + [pa.string()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns],
                                                 ["doc_id", "lang", *COUNTS, *MEASURES, "script"])

    return measure


def bands(measured: DataFrame, path: str) -> DataFrame:
    """Middle and spread of each measure for each pair of ``lang`` and ``script``.

    Both are those of the language's regular documents, drawn towards the script's the fewer there
    are.  ``_spread`` is that of a text of one word and shrinks with the root of the length;
    ``_apart`` is what the language may differ from its script by.
    """
    def middles(key: str) -> DataFrame:
        return measured.where("NOT base_failed").groupBy(key).agg(
            F.count("*").alias(f"{key}_docs"), *[F.percentile_approx(m, 0.5, 1000).alias(f"{key}_{m}") for m in MEASURES])

    def spreads(key: str) -> DataFrame:
        off = [(F.abs(F.col(m) - F.col(f"{key}_{m}")) * F.sqrt("n_words")).alias(m) for m in MEASURES]
        middle = stored(middles(key), f"{path}/{key}_middles")
        wide = (matched(measured.where("NOT base_failed"), middle, [key]).select(key, *off).groupBy(key)
                .agg(*[(1.4826 * F.percentile_approx(m, 0.5, 1000)).alias(f"{key}_{m}_off") for m in MEASURES]))
        return matched(middle, wide, [key])

    by_lang, by_script = spreads("lang"), spreads("script")
    both = matched(matched(measured.select("lang", "script").distinct(), by_lang, ["lang"]), by_script, ["script"])
    n = F.coalesce("lang_docs", F.lit(0))
    own = n / (n + SCRIPT_DOCS)
    columns = []
    for m in MEASURES:
        # A language without regular documents has only its script's bands.
        usual = F.coalesce(f"script_{m}", f"lang_{m}")
        wide = F.coalesce(f"script_{m}_off", f"lang_{m}_off")
        columns += [(own * F.coalesce(f"lang_{m}", usual) + (1 - own) * usual).alias(f"{m}_middle"),
                    (own * F.coalesce(f"lang_{m}_off", wide) + (1 - own) * wide).alias(f"{m}_spread"),
                    ((1 - own) * usual * APART).alias(f"{m}_apart")]
    return stored(both.select("lang", "script", *columns), f"{path}/bands")


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written and read again, so that joins know their size and broadcast them only if small."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def matched(rows: DataFrame, more: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``more`` for equal ``keys``, where nulls are equal too."""
    renamed = more.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return rows.join(renamed, same, "left").drop(*[f"_{key}" for key in keys])


def distance(measure: str) -> Column:
    """How many spreads of a text of this length the measure lies off its middle."""
    floor = F.greatest(F.col(f"{measure}_middle") * 0.01, F.lit(0.002))
    spread = F.sqrt(F.pow(f"{measure}_spread", 2) / F.greatest("n_words", F.lit(1)) + floor * floor
                    + F.pow(f"{measure}_apart", 2))
    return (F.col(measure) - F.col(f"{measure}_middle")) / spread


#: Distances below and above which a text is rejected.
LIMITS = {"chars_per_token": (-4.5, 12.0), "byte_share": (None, 40.0), "token_entropy": (-25.0, 25.0)}


def judge_fertility(docs: DataFrame, vocabulary: str,
                    limits: dict[str, tuple[float | None, float | None]] = LIMITS) -> DataFrame:
    """Counts, measures and verdict for every document of ``doc_id, text, lang``.

    ``base_failed`` marks texts of under 10 words and those with over 20% of their words in
    repeated five-word runs; they are rejected and do not shape the bands.  ``kept`` is false
    for them and for texts outside a band of their language.  A null text has no words; a null
    language is one of its own.  The fewer regular documents a language has, the more its bands are
    those of its script.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "lang", "text")
    id_type, lang_type = (texts.schema[c].dataType.simpleString() for c in ("doc_id", "lang"))
    schema = (f"doc_id {id_type}, lang {lang_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", "
              + ", ".join(f"{c} double" for c in MEASURES) + ", script string")
    folder = job_dir(spark, "fertility")
    path = f"{folder}/measured"
    texts.mapInArrow(measure_texts(vocabulary), schema).write.parquet(path)  # texts are encoded once
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = spark.read.schema(schema).parquet(path).withColumn("base_failed", failed)
    inside = F.lit(True)
    for measure, (low, high) in limits.items():
        away = distance(measure)
        inside &= (F.lit(True) if low is None else away >= low) & (F.lit(True) if high is None else away <= high)
    judged = matched(measured, bands(measured, folder), ["lang", "script"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
                         "lang", "script", *MEASURES)
