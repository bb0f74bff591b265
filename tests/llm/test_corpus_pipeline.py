"""The whole corpus pipeline: what goes, what stays, and that no intermediate files are left."""

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.suffix_dedup import cut_repeats
from eventide.llm.words import _hashes, word_hashes
from eventide.session import made_folders


def test_pipeline_packs_documents_and_leaves_no_files(spark, small):
    before = made_folders()
    packed = corpus_pipeline.run(spark, small)
    left = made_folders() - before
    assert len(left) == 1 and all(left.copy().pop().rsplit("/", 1)[-1] in file for file in packed.inputFiles())
    # Gapless sequences of at most 2,048 tokens, from documents of the table.
    sums = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sums.count() > 0 and sums.where("n != end OR n > 2048").count() == 0
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id")
    assert packed.join(known, "doc_id", "left_anti").count() == 0


def test_cutting_keeps_columns_of_any_name(spark):
    passage = " ".join(f"word{i}" for i in range(90))
    rows = [(1, f"one {passage} end", 7, "a", "x"), (2, f"two {passage} fin", 8, "b", "y"), (3, None, 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, kept string, row string")
    got = {r.doc_id: r for r in cut_repeats(docs, words=51).collect()}
    assert got[1].asDict().keys() == set(docs.columns)
    assert "word5 " not in got[1].text and got[1].text.startswith("one") and got[2].text.endswith("fin")
    assert [(r.key, r.kept, r.row) for _, r in sorted(got.items())] == [(7, "a", "x"), (8, "b", "y"), (9, None, None)]
    assert got[3].text is None


def test_workers_remember_a_bounded_number_of_words():
    words = [b"w%d" % i for i in range(150_000)]
    assert len(set(word_hashes(words).tolist())) == len(words)
    assert len(_hashes) <= 100_000
