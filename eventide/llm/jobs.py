"""Jobs that apply the operators to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.best_fit import pack_documents
from eventide.llm.bloom_lm import score_language
from eventide.llm.fertility import judge_fertility
from eventide.llm.html_text import extract_text
from eventide.llm.ngram_join import join_ngrams, keep_distinct
from eventide.llm.pivot_search import nearest_vectors
from eventide.llm.quality_vote import vote_quality
from eventide.llm.source_mix import apply_mix, mix_sources
from eventide.llm.suffix_dedup import cut_digests, cut_repeats
from eventide.llm.toxicity import keep_clean, remainder, score_toxicity
from eventide.llm.url_filter import judge_urls
from eventide.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(read_table(spark, folder, "documents"))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fertility_job(spark: SparkSession, folder: str) -> DataFrame:
    return judge_fertility(read_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def best_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_vote_job(spark: SparkSession, folder: str) -> DataFrame:
    return vote_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pivot_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def html_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(read_table(spark, folder, "pages"))


def bloom_lm_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_language(read_table(spark, folder, "documents"), held_out=remainder(F.col("doc_id"), 10) == 0)


def suffix_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return cut_digests(read_table(spark, folder, "documents"))


def ngram_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return join_ngrams(read_table(spark, folder, "documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    return keep_clean(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_distinct(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere too."""
    return cut_repeats(docs, words=51)


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apply_mix(docs)


def pack_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))
