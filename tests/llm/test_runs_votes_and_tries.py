"""Periodic runs, the quality vote and the prefix trie against plain versions on made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm.periodic_runs import find_runs, run_digests, runs_in
from eventide.llm.prefix_trie import conversation_trie
from eventide.llm.quality_vote import vote_quality
from tests.conftest import spark_rows


def plain_runs(words, least):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_every_period():
    rng = random.Random(4)
    for _ in range(300):
        texts = []
        for _ in range(3):
            text = []
            for _ in range(rng.randint(0, 4)):
                unit = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 12))]
                text += (unit * 50)[:rng.randint(1, 50)]
            texts.append(text)
        bounds = np.cumsum([0, *map(len, texts)])
        codes = np.array([10 * i + word for i, text in enumerate(texts) for word in text], dtype=np.int64)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        want = [(start + at, length, period) for text, at in zip(texts, bounds.tolist())
                for start, length, period in plain_runs(text, 12)]
        assert list(zip(*(column.tolist() for column in runs_in(codes, ends, 12)))) == want


def test_runs_of_odd_documents(spark):
    chorus = " ".join(["la", "li", "lu"] * 5)
    rows = [(1, f"so it goes {chorus} end", "x"), (1, f"so it goes {chorus} end", "y"), (2, None, "x"), (None, "  \n", "x"),
            (3, "one two three", "x"), (4, "na " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = spark_rows(find_runs(docs))
    song = (1, ((3, 15, 3),), "so it goes la li lu end")
    assert sorted(got, key=str) == sorted([song, song, (2, (), ""), (None, (), ""), (3, (), "one two three"),
                                           (4, ((0, 50_000, 1),), "na")], key=str)
    digests = {row.doc_id: row for row in run_digests(docs).collect()}
    assert tuple(digests[1])[1:6] == (1, 3, 15, 3, 5000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"3,15,3\n").hexdigest()
    assert tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_digests(docs.limit(0)).count() == 0


def plain_trie(conversations):
    members, children, saved, leaves = defaultdict(list), defaultdict(set), Counter(), Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * (len(node[-1][1]) if node else 0)
            leaves[node[:depth]] += not children[node]
    digest = lambda node: hashlib.sha256(",".join(str(i) for i in members[node] if conversations[i] == node).encode()).hexdigest()
    return [(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node],
             saved[node], digest(node)) for node, ids in members.items()]


@pytest.mark.parametrize("shard_turns", [1_000_000, 60, 1])
def test_trie_equals_a_dictionary_of_prefixes(spark, shard_turns):
    rng = random.Random(8)
    # Made-up turns; few texts, so that openings are shared.
    texts = ["", "yes", "no", "why is that?"]
    conversations = {i: tuple((rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 40])))
                     for i in range(90)}
    conversations |= {i: conversations[7] for i in range(200, 300)}
    rows = [(i, None if at == 0 else at, role or None, text or None, 0)
            for i, turns in conversations.items() for at, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = [tuple(row) for row in conversation_trie(turns, everyone, shard_turns).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(conversations), key=str)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(none).count() == 0


def test_quality_vote_on_held_out_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    scored = vote_quality(docs, labels)
    assert scored.count() == docs.count()
    held_out = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted", "score").collect()
    assert len(held_out) > 50 and all(0 <= row.score <= 1 for row in held_out)
    right = [row.quality == row.predicted for row in held_out]
    assert sum(right) >= 0.97 * len(right)


def test_quality_vote_on_odd_rows(spark):
    rows = [(i, "a plain line of words" if i % 2 else "### !! ###", 1) for i in range(40)]
    rows += [(50, None, 1), (51, "", 1), (None, "a plain line of words", 1), (1, "a plain line of words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(3, None), (None, 1)], "doc_id long, quality int")
    got = [(row.doc_id, row.predicted) for row in vote_quality(docs, labels).collect()]
    assert sorted(got, key=str) == sorted([(i, i % 2) for i in range(40)] + [(50, 0), (51, 0), (None, 1), (1, 1)], key=str)
    assert vote_quality(docs.limit(0), labels).count() == 0
    assert {row.score for row in vote_quality(docs, labels.limit(0)).collect()} == {0.0}
