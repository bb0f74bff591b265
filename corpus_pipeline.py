"""The corpus pipeline: from crawled documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on; the last
returns the packed sequences.  A stage's result is written before the next stage begins, which
then deletes the intermediate files of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import jobs
from eventide.session import delete_made, job_dir, made_folders, use_small_batches
from eventide.tables import read_table

# Folders that stages made for themselves, to be deleted when the next one begins.
_spent: set[str] = set()


def clear_spent(spark: SparkSession, docs: DataFrame | None = None) -> None:
    """Delete the intermediate files of stages whose result is written; what ``docs`` is read from stays."""
    in_use = docs.inputFiles() if docs is not None else []
    for folder in sorted(_spent & made_folders()):
        if not any(folder.rsplit("/", 1)[-1] in file for file in in_use):
            delete_made(spark, folder)
            _spent.discard(folder)


def stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``function`` as a stage of the pipeline, which makes room before it starts."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        clear_spent(spark, docs)
        use_small_batches(spark)
        before = made_folders()
        out = function(spark, docs, sf_dir)
        _spent.update(made_folders() - before)
        return out

    return run_stage


STAGES = [
    ("toxicity", stage(jobs.drop_toxic)),
    ("near_duplicates", stage(jobs.drop_near_duplicates)),
    ("repeated_passages", stage(jobs.cut_repeated_passages)),
    ("source_mix", stage(jobs.mix_documents)),
    ("packing", stage(jobs.pack_mixed)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; only the last result stays in the shared folder."""
    docs, folder, path = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus-pipeline"), None
    for name, apply_stage in STAGES:
        result, before, path = apply_stage(spark, docs, sf_dir), path, f"{folder}/{name}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_made(spark, before)
    clear_spent(spark)
    return docs
