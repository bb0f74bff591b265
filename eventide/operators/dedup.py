"""First rows, running counts and new-key detection per key.

Picking a key's first row is a ``min`` over a struct whose leading fields are
the ordering, so Spark aggregates partially before the shuffle: a hot key (one
user may write a large share of all events) collapses to one row per input
partition instead of landing whole in one task.  Running counts split each
key's rows into short time chunks and add the counts of earlier chunks, so no
task holds more than one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time chunks a key's running count is split into.
DEFAULT_CHUNK_MS = 60_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nulls_last(c: Column | str) -> list[Column]:
    """Sort fields that order ``c`` ascending with NULL after every value."""
    c = _c(c)
    return [c.isNull(), c]


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching each key column, NULL matching NULL."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` (a list of sort fields, ascending).

    NULL key parts form their own group.  ``columns`` limits the carried columns
    (default: all that are not keys).
    """
    keys = list(keys)
    carried = [c for c in (df.columns if columns is None else columns) if c not in keys]
    fields = [_c(o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*fields, F.struct(*carried).alias("_row"))
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")) \
        .select(*keys, *[F.col(f"_first._row.{c}").alias(c) for c in carried])


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      time_col: str = "time_ms", amount: int = 1, prior: DataFrame | None = None,
                      out: str = "n", chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Tag each row with its key's running count: ``amount`` times its 1-based rank.

    Rows of a key are ranked by ``order``, whose first field must be ``time_col``.
    ``prior`` holds counts from earlier batches as ``(keys..., prior_n)``; the
    count then continues from them.  NULL key parts match each other.
    """
    keys = list(keys)
    t = F.col(time_col)
    chunk = ((t - F.pmod(t, F.lit(chunk_ms))) / F.lit(chunk_ms)).cast("long")
    tagged = df.withColumn("_chunk", chunk)
    counts = tagged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if prior is not None:
        p = prior.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("prior_n").alias("_prior"))
        cond = None
        for k in keys:
            part = offsets[k].eqNullSafe(p[f"_p_{k}"])
            cond = part if cond is None else cond & part
        offsets = offsets.join(p, cond, "left") \
            .withColumn("_before", F.col("_before") + F.coalesce(F.col("_prior"), F.lit(0))) \
            .drop(*[f"_p_{k}" for k in keys], "_prior")
    o = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"), "_before")
    cond = tagged["_chunk"] == o["_k_chunk"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(o[f"_k_{k}"])
    joined = tagged.join(o, cond, "inner")
    rank = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*[_c(x) for x in order]))
    return joined.withColumn(out, (rank + F.col("_before")) * F.lit(amount)) \
        .drop("_chunk", "_before", "_k_chunk", *[f"_k_{k}" for k in keys])


def latest_so_far(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str,
                  time_col: str, out: str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Add ``out``: the greatest ``value`` among a key's rows up to and including this one.

    Rows of a key are ranked by ``order``, whose first field must be ``time_col``.  As in
    ``occurrence_number``, a key's rows are split into short time chunks, and a chunk is told
    the greatest value before it.  Rows with a NULL in ``keys`` get NULL.
    """
    keys, t = list(keys), F.col(time_col)
    known = None
    for k in keys:
        known = F.col(k).isNotNull() if known is None else known & F.col(k).isNotNull()
    tagged = df.withColumn("_chunk", ((t - F.pmod(t, F.lit(chunk_ms))) / F.lit(chunk_ms)).cast("long")) \
        .withColumn("_value", F.when(known, _c(value)))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = tagged.where(known).groupBy(*keys, "_chunk").agg(F.max("_value").alias("_top")) \
        .select(*keys, "_chunk", F.max("_top").over(earlier).alias("_before")).where(F.col("_before").isNotNull())
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*[_c(o) for o in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.join(before, [*keys, "_chunk"], "left") \
        .withColumn(out, F.greatest(F.max("_value").over(inside), F.col("_before"))) \
        .drop("_chunk", "_value", "_before")


def new_keys(keys_df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``keys_df`` absent from ``seen``, NULL matching NULL."""
    distinct = keys_df.select(*keys).distinct()
    s = seen.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = None
    for k in keys:
        part = distinct[k].eqNullSafe(s[f"_s_{k}"])
        cond = part if cond is None else cond & part
    return distinct.join(s, cond, "left_anti")


def unseen_keys(events: DataFrame, is_new: Column, keys: Sequence[str],
                order: Sequence[Column | str], columns: Sequence[str] | None = None) -> DataFrame:
    """First row of each key that only rows with ``is_new`` have.

    NULL key parts match NULL.  Counting the result per report group gives the
    visitors a batch adds.  One grouping finds both the first row and whether an
    earlier one exists, so a hot key is one row per input partition.
    """
    keys = list(keys)
    carried = [c for c in (events.columns if columns is None else columns) if c not in keys]
    fields = [_c(o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*fields, F.struct(*carried).alias("_row"))
    return events.groupBy(*keys).agg(F.min(packed).alias("_first"), F.bool_and(is_new).alias("_new")) \
        .where("_new").select(*keys, *[F.col(f"_first._row.{c}").alias(c) for c in carried])


def merge_by_row_key(events: DataFrame, order: Sequence[Column | str],
                     key: str = "row_key", data: str = "data",
                     constant: Sequence[str] = ("log_time_ms", "log_date")) -> DataFrame:
    """Collapse events that share a key into one record, the last write winning per field.

    ``order`` sorts writes ascending; per field the value of the greatest write
    wins.  ``constant`` columns are the same for all events of a key.  One
    hash shuffle by key serves both aggregation steps.
    """
    fields = [_c(o).alias(f"_o{i}") for i, o in enumerate(order)]
    cells = events.repartition(key).select(
        key, *constant, *fields, F.explode_outer(data).alias("_field", "_value"))
    latest = cells.groupBy(key, "_field").agg(
        F.max(F.struct(*[f"_o{i}" for i in range(len(fields))], "_value")).alias("_last"),
        *[F.first(c).alias(c) for c in constant])
    entry = F.when(F.col("_field").isNotNull(), F.struct(F.col("_field"), F.col("_last._value")))
    return latest.groupBy(key).agg(
        *[F.first(c).alias(c) for c in constant],
        F.map_from_entries(F.collect_list(entry)).alias(data)) \
        .select(key, *constant[:1], data, *constant[1:])
