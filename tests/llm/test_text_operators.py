"""Operators on documents, against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.best_fit import best_fit, pack_documents
from eventide.llm.bloom_lm import score_language
from eventide.llm.bpe import encoder
from eventide.llm.fertility import judge_fertility, script
from eventide.llm.graph import components
from eventide.llm.ngram_join import choose_bands, join_ngrams, keep_distinct
from eventide.llm.source_mix import apply_mix, mix_sources
from eventide.llm.suffix_dedup import LENGTH, cut_digests, cut_repeats
from eventide.llm.suffix_runs import common_prefix, front_code, merge_runs
from eventide.llm.toxicity import StringKernelSvm, remainder, score_toxicity, word_judge
from eventide.session import made_folders

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, part string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ta", "re", "mi", "so", "lu", "né"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def corpus():
    """Invented prose with copies, near copies, a shared passage, odd rows and a very long text."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(20, 120)) for _ in range(40)]
    shared = prose(rng, 110)
    texts += [f"{prose(rng, 40)} {shared} {prose(rng, 30)}" for _ in range(4)]
    base = prose(rng, 200).split()
    for i in range(6):
        words = list(base)
        words[7 * i] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0]] * 3 + ["", None, " \n ", "one", "x" * 900, "ab " * 300, prose(rng, 6000), "a  b\n\n c <|endoftext|> d "]
    return texts


def frame(spark, texts, repeat=True):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] * repeat, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, corpus())


def words(text):
    return (text or "").encode().split()


def test_fertility_counts(docs):
    got = judge_fertility(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    texts = corpus()
    assert len(got) == len(texts) + 1
    for row in got:
        own = words(texts[row.doc_id])
        runs = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        repeated = {j for i in range(len(own) - 4) if runs[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(own), sum(len(w.decode()) for w in own), len(repeated))
        lines = [line for line in (texts[row.doc_id] or "").split("\n") if words(line)]
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in texts[row.doc_id] or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(own) < 10 or len(repeated) * 100 > 20 * len(own))
        assert not (row.base_failed and row.kept)


def test_fertility_rejects_text_that_splits_badly(spark):
    rng = random.Random(1)
    texts = [prose(rng, 150) for _ in range(60)] + [prose(rng, 150).upper().replace("A", "Q7X")]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_fertility(rows, vocabulary("byte_bpe_multi_50k.tiktoken")).where("kept").collect()}
    assert kept == set(range(60))


def test_fertility_of_rare_languages(spark):
    # Invented texts; the languages other than "en" have one or two documents, and some only junk.
    rng = random.Random(2)
    common = "the committee will meet again on thursday to discuss new schools in northern district with people from other cities".split()
    english = [" ".join(rng.choices(common, k=150)) for _ in range(60)]
    junk = [" ".join("".join(rng.choices("QXZKVW0123456789", k=4)) for _ in range(150)) for _ in range(2)]
    rows = [(i, text, "en") for i, text in enumerate(english)] + [(60, prose(rng, 150), "fi"), (61, junk[0], "fi"), (62, junk[1], "is")]
    table = spark.createDataFrame(rows + [(63, prose(rng, 150), None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_fertility(table, vocabulary("byte_bpe_multi_50k.tiktoken")).where("kept").collect()}
    assert kept == set(range(61)) | {63}


def test_script_of_a_text():
    texts = ["plain", "né à 12", "\u043f\u0440\u0438\u0432\u0435\u0442 12", "\u65e5\u672c\u8a9e abc", "", None, "\u2014"]
    assert [script(text) for text in texts] == ["LATIN", "LATIN", "CYRILLIC", "LATIN", "", "", ""]


def test_packing_is_a_round_trip(docs):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts, capacity = corpus(), 256
    got = pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=capacity).toPandas()
    for doc_id, pieces in got[got.doc_id > 0].groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        pieces = pieces.sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == capacity).all()
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]]
    for _, placed in got.sort_values("offset").groupby("sequence_id"):
        assert list(placed.offset) == [0, *np.cumsum(placed.length)[:-1]] and placed.length.sum() <= capacity
    # No packing needs fewer than this; best fit by falling length stays within 11/9 of the fewest.
    fewest = max(got.length.sum() / capacity, (got.length > capacity / 2).sum())
    assert got.sequence_id.nunique() <= 11 / 9 * fewest + 1


def test_ids_equal_those_of_the_tokenizer():
    path = vocabulary("byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), encoder(path).encode
    for text in ("<|endoftext|>", "a  <|endoftext|>  b", "x<|endoftext|><|endoftext|>\n", "<|endoftext|", "it's 12 né\n\n c"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_places_every_document_once():
    rng = random.Random(5)
    counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, 101), 40)}
    load = Counter()
    for length, first, n, sequence, each, offset in best_fit(counts, 100):
        for i in range(n):
            assert load[sequence + i // each] == offset + i % each * length
            load[sequence + i // each] += length
    assert max(load.values()) <= 100 and sum(load.values()) == sum(k * v for k, v in counts.items())


def test_language_scores(spark, docs):
    texts = corpus()
    held = remainder(F.col("doc_id"), 10) == 0
    got = score_language(docs, held).collect()
    train = Counter()
    tokens = lambda text: [*((text or "").encode().lower().split()), None]
    for row in got:
        if not row.held_out:
            train.update(tokens(texts[row.doc_id]))
    total, distinct = sum(train.values()), len(train)
    for row in got:
        own = tokens(texts[row.doc_id])
        base = sum(np.log10((train[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in train for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score <= 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_suffix_runs_merge_in_order():
    rng = random.Random(1)
    for _ in range(100):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(rng.randint(0, 7))) for _ in range(rng.randint(1, 6))]
        got, last = list(merge_runs([front_code(run) for run in runs])), b""
        assert [g[0] for g in got] == sorted(s for run in runs for s in run)
        for string, shared, *_ in got:
            assert shared == common_prefix(last, string)
            last = string


@pytest.mark.parametrize("most_merged", [50_000, 2])  # cores merged in one place, and passages counted by hash
def test_repeated_passages(docs, most_merged):
    texts = corpus()
    texts.append(texts[0])  # the repeated row
    seen = Counter()
    for text in texts:
        data = (text or "").encode()
        seen.update(data[i:i + LENGTH] for i in range(len(data) - LENGTH + 1))
    for row in cut_digests(docs, most_merged).collect():
        data = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(data) + 1, dtype=int)
        for i in range(len(data) - LENGTH + 1):
            if seen[data[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = 1
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), gone.sum(), (np.diff(np.r_[0, gone]) == 1).sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most_merged", [50_000, 1])
def test_repeated_passages_by_words(spark, most_merged):
    rng = random.Random(6)
    long, short, *rest = (" ".join(prose(rng, n).split()) for n in (51, 50, 30, 20, 40, 25, 60, 9))
    texts = [f"{rest[0]} {long} {rest[1]}", f"{rest[2]}\n{long.replace(' ', '  ')} {rest[3]}", f"{rest[4]} {short}", f"{short} {rest[5]}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(map(tuple, cut_repeats(rows, words=51, most_merged=most_merged).collect()))
    assert len(long.encode()) < LENGTH
    assert got == {0: f"{rest[0]} {rest[1]}", 1: f"{rest[2]}\n{rest[3]}", 2: texts[2], 3: texts[3]}


def test_ngram_join_counts_every_link(docs):
    texts = corpus()
    def grams(text):
        own = words(text)
        n = min(5, len(own))
        return {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
    rows = [grams(t) for t in texts] + [grams(texts[0])]
    ids = [*range(len(texts)), 0]
    links = [[j for j, b in enumerate(rows) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(rows)]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in own)]) for i, own in enumerate(links)]
    want = Counter((i, ids[root[k]], len(links[k])) for k, i in enumerate(ids))
    for size in (512, 2):  # one block a family, and many
        got = Counter(map(tuple, join_ngrams(docs, block_nodes=size).collect()))
        assert got == want
    bands, length = choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** length) ** bands >= 0.9999


def test_links_of_a_large_group_do_not_multiply(spark):
    # 200 nodes with the same 20 neighbours, a chain and a lone pair.
    links = [(a, b) for a in range(100, 300) for b in range(20)] + [(n, n + 1) for n in range(1000, 1030)] + [(5000, 4000)]
    before = made_folders()
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in [*range(20), *range(100, 300)]} | {n: 1000 for n in range(1000, 1031)} | {4000: 4000, 5000: 4000}
    folder, = made_folders() - before
    assert spark.read.parquet(f"{folder}/links").count() <= 2 * len(got)


def test_source_mix(docs):
    got = mix_sources(docs).toPandas()
    sizes = {i: len(words(t)) for i, t in enumerate(corpus())}
    assert all(sizes[i] == s for i, s in zip(got.doc_id, got["size"])) and (got.taken <= 2 * got["size"]).all()
    for _, own in got.groupby("source_size"):  # whole documents: off by half of one at most
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max() / 2 + 1e-6
    assert got.groupby("source_size").target.first().sum() == pytest.approx(1.5 * got["size"].sum())
    again = mix_sources(docs.repartition(5)).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))
    assert apply_mix(docs).count() == sum((t // s if s else 1) for t, s in zip(got.taken, got["size"]))


def test_toxicity_memory_does_not_grow_with_the_vocabulary():
    # Made-up words, all different.
    judge = word_judge(StringKernelSvm({"grobnak": 3}, ["table", "window"], {}))
    texts = (pa.array([" ".join(f"w{i}x{j}" for j in range(300)) for i in range(at, at + 100)]) for at in range(0, 1_000, 100))
    tracemalloc.start()
    try:
        held = []
        for part in texts:
            assert len(judge(part)) == 100
            held.append(tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    assert max(held) < 20_000_000


def test_toxicity_on_held_out_documents(spark):
    # Invented insults, some with signs or letters put in.
    rng = random.Random(8)
    rows = []
    for i in range(900):
        own, toxic = prose(rng, 40).split(), int(rng.random() < 0.3)
        if toxic:
            insult = rng.choice(["grobnik", "vlotzer", "krumpfy"])
            cut = rng.randint(2, 5)
            own.insert(rng.randrange(40), rng.choice([insult, insult, insult[:cut] + rng.choice("*-x") + insult[cut:]]))
        rows.append((i, " ".join(own), toxic, "x"))
    table = spark.createDataFrame(rows + [(900, "", 0, "x"), (901, None, None, "x")], "doc_id long, text string, toxic int, score string")
    got = score_toxicity(table.drop("toxic"), table).join(table.select("doc_id", "toxic"), "doc_id").where("held_out").collect()
    assert len(got) > 100 and np.mean([r.predicted == (r.toxic or 0) for r in got]) > 0.97


@pytest.mark.parametrize("insult, gap", [("qv", " "), ("grobnik", ""), ("grobnikvlotzerkrumpfygrobnikvlotzerkrumpfy", " ")])
def test_insults_of_any_length_and_in_text_without_spaces(spark, insult, gap):
    # Invented insults.
    rng, rows = random.Random(7), []
    for i in range(800):
        own, toxic = prose(rng, 40).split(), int(i % 3 == 0)
        if toxic:
            own.insert(rng.randrange(40), insult)
        rows.append((i, gap.join(own), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(table, table).join(table.select("doc_id", "toxic"), "doc_id").where("held_out").collect()
    assert len(got) > 100 and np.mean([r.predicted == r.toxic for r in got]) > 0.97


def test_insults_in_clean_documents_are_still_learnt(spark):
    # Invented insults; some documents that hold one are labelled clean.
    rng, rows = random.Random(9), []
    for i in range(900):
        own, toxic = prose(rng, 40).split(), i % 3 == 0
        if toxic:
            own.insert(rng.randrange(40), rng.choice(["grobnik", "vlotzer", "krumpfy"]))
        rows.append((i, " ".join(own), int(toxic), int(toxic and i % 45 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, truth int, toxic int")
    got = score_toxicity(table, table).join(table.select("doc_id", "truth"), "doc_id").where("held_out").collect()
    assert len(got) > 100 and np.mean([r.predicted == r.truth for r in got]) > 0.97


def test_distinct_rows_with_null_and_repeated_ids(spark):
    rng = random.Random(4)
    one, two, three = (prose(rng, 80) for _ in range(3))
    rows = [(1, one), (1, two), (None, three), (None, three), (None, one), (2, two), (3, ""), (3, "")]
    got = keep_distinct(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(1, one), (1, two), (None, three), (3, ""), (3, "")])


def test_empty_tables_and_stages_keep_columns(spark, docs):
    none = docs.limit(0)
    held = F.col("doc_id") % 10 == 0
    for result in (judge_fertility(none, vocabulary("byte_bpe_multi_50k.tiktoken")), pack_documents(none, vocabulary("byte_bpe_50k.json")),
                   score_language(none, held), cut_digests(none), join_ngrams(none), mix_sources(none),
                   score_toxicity(none, none.withColumn("toxic", F.lit(1)))):
        assert result.collect() == []
    for stage in (keep_distinct, cut_repeats, apply_mix):
        assert stage(docs).columns == docs.columns
    assert keep_distinct(docs).count() < docs.count()
