"""Mixing the sources of a corpus to target weights by weighted random sampling.

Every source gets a word budget.  Whole epochs of a source come first; the rest of
its budget goes to the documents with the smallest exponential keys ``-ln(u) / q``
(Efraimidis-Spirakis), where ``u`` is a uniform hash of the document's id and ``q``
its quality weight.  Selection reads off one cut key per source, so documents are
never joined with each other and no task sorts a whole source: keys are first summed
in narrow ranges, and only the range that holds the cut is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.words import WORD_PATTERN
from eventide.session import job_dir

SYMBOLS = "#*$%&|<>{}"
#: Ranges of equal width on the logarithm of the key, whose density is below 0.37 for any weight.
KEY_RANGES = 1 << 14


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def symbol_quality(text: Column) -> Column:
    """From 1 for plain prose down to 0.1 for texts with over 9% of markup symbols."""
    share = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(1.0) - 10 * share, F.lit(0.1)), F.lit(1.0))


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """An exponential variable with rate ``quality``; the same for every run with this seed."""
    u = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(u) / quality


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Word budgets from ``source, source_size``.

    ``share`` times all words are dealt out by weight; the weights repeat over the sources
    in code-point order, null last.  A source takes at most ``most`` times its size, and
    what it leaves goes to the others by weight.  Adds ``target``.
    """
    # One row a source: these windows stay small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), position.cast("int")))
    full = F.col("source_size") * most
    level = full / F.col("weight")
    everyone = Window.partitionBy()
    upto = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, 0)
    # A source is filled if the budget covers everybody at its level.
    filled = weighted.withColumn("level", level).select(
        "*", (F.sum(full).over(upto) + F.col("level") * (F.sum("weight").over(everyone) - F.sum("weight").over(upto))
              <= F.sum("source_size").over(everyone) * share).alias("filled"))
    left = (F.sum("source_size").over(everyone) * share
            - F.sum(F.when(F.col("filled"), full).otherwise(0.0)).over(everyone))
    others = F.sum(F.when(~F.col("filled"), F.col("weight")).otherwise(0.0)).over(everyone)
    target = F.when(F.col("filled"), full).otherwise(F.least(full, left * F.col("weight") / others))
    return filled.select("source", "source_size", target.alias("target"))


def mix_plan(keyed: DataFrame, **budget) -> DataFrame:
    """For each source of ``source, size, key``: its budget, whole epochs and cut key.

    The mix takes a document ``epochs`` times, and once more if its key is at most ``cut``.
    """
    spot = F.floor((F.log(F.greatest("key", F.lit(1e-9))) + 21) / 30 * KEY_RANGES)
    ranged = keyed.withColumn("spot", F.least(F.greatest(spot, F.lit(0)), F.lit(KEY_RANGES)))
    sums = ranged.groupBy("source", "spot").agg(F.sum("size").alias("size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), **budget)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("spot")) - F.col("size")
    cuts = (sums.withColumn("before", before).alias("s")
            .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
            .select("s.source", "s.spot", "before", "rest"))
    inside = (ranged.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                                     & (F.col("r.spot") == F.col("c.spot")))
              .select("r.source", "key", "size", "before", "rest"))
    ahead = F.sum("size").over(Window.partitionBy("source").orderBy("key", "size")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    taken = (F.col("before") + ahead + F.col("size") / 2) <= F.col("rest")
    last = (inside.withColumn("taken", taken).groupBy("source")
            .agg(F.max(F.when(F.col("taken"), F.col("key"))).alias("last"), F.min("key").alias("first")))
    # No document of the range fits: the cut lies just below its first key.
    cut = F.coalesce(F.col("last"), F.col("first") * (1 - 1e-12), F.lit(-1.0))
    return (targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
            .select("t.source", "source_size", "target", "epochs", cut.alias("cut")))


def mix_sources(docs: DataFrame, seed: int = 17, **budget) -> DataFrame:
    """How often the mix takes each document of ``doc_id, text, source``.

    Returns ``doc_id, size, source_size, target, taken``, where ``taken`` counts words,
    repeats included.  A null text has size 0 and is never taken; a null source is a source
    of its own; documents with the same key are taken together.  Other columns are ignored.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"),
                        sampling_key(F.col("doc_id"), symbol_quality(F.col("text")), seed).alias("key"))
    folder = job_dir(spark, "source-mix")
    keyed.write.parquet(f"{folder}/keyed")  # texts are read once
    keyed = spark.read.schema(keyed.schema).parquet(f"{folder}/keyed")
    # Stored, the plan has a known size: with few sources Spark broadcasts it, and a large source stays spread.
    mix_plan(keyed, **budget).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    times = (F.col("epochs") + (F.col("key") <= F.col("cut")).cast("long")).cast("long")
    return (keyed.alias("k").join(plan.alias("p"),
                                  F.col("k.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                    (F.col("size") * times).alias("taken")))


def apply_mix(docs: DataFrame, seed: int = 17, **budget) -> DataFrame:
    """``docs`` as mixed: each document as often as the mix takes it, columns unchanged.

    Documents without words have no part in any budget and stay as they are.
    """
    spark, columns = docs.sparkSession, docs.columns
    size, key = n_words(F.col("text")), sampling_key(F.col("doc_id"), symbol_quality(F.col("text")), seed)
    folder = job_dir(spark, "source-mix")
    keyed = docs.select("source", size.alias("size"), key.alias("key"))
    keyed.write.parquet(f"{folder}/keyed")
    mix_plan(spark.read.schema(keyed.schema).parquet(f"{folder}/keyed"), **budget).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    times = F.when(size == 0, 1).otherwise(F.col("p.epochs") + (key <= F.col("p.cut")).cast("long")).cast("int")
    return (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select(*[F.col(f"d.`{c}`") for c in columns], F.explode(F.array_repeat(F.lit(0), times)).alias("_copy"))
            .select(*columns))
