"""An event log that late and repeated writes are merged into, day folder by day folder."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import row_key_time_ms
from eventide.functions.time import epoch_ms_to_date
from eventide.session import delete_made, made_here

# Per row key the latest version of each field; the last three columns name the folders.
SCHEMA = ("row_key string, fields map<string, struct<version_ts: timestamp, value: string>>, "
          "day date, since date, rewritten_on date")

# Folder of keys whose time cannot be read.
NO_DAY = "0001-01-01"


class Part(NamedTuple):
    """A day's rows of the batches ``since`` to ``rewritten_on``."""

    rewritten_on: _dt.date
    since: _dt.date
    rows: int


def parts_in_force(parts: Iterable[Part]) -> list[Part]:
    """The newest part and those before it that no newer one contains, newest first."""
    kept: list[Part] = []
    for part in sorted(parts, reverse=True):
        if not kept or part.rewritten_on < kept[-1].since:
            kept.append(part)
    return kept


def parts_to_rewrite(parts: Sequence[Part], cells: int) -> list[Part]:
    """The newest of a day's ``parts`` that are not much larger than what is merged into them.

    So a row is rewritten a few times at most, however many late batches touch its day.
    """
    taken: list[Part] = []
    for part in parts:
        if part.rows > cells:
            break
        taken.append(part)
        cells += part.rows
    return taken


class MergedEventLog:
    """Records folded from cells ``row_key, field, value, version_ts`` under ``path``.

    A batch rewrites the day folders that its cells belong to and leaves all other files alone.
    A day is kept in parts: the batch and the newest parts of about its size become one new part, so
    that a few late cells do not rewrite a large day.  Reading merges a day's parts.  Parts are named by
    their batches, so running the latest batch again gives the same rows, and a failed batch leaves
    the old parts in force for the days it did not finish.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _parts(self, before: _dt.date | None = None) -> tuple[DataFrame, dict[_dt.date, list[Part]]]:
        """All stored rows and, for each day, its parts below ``before``."""
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMA), {}
        # Only folder names and row counts are read: a few for each day.
        names = rows.groupBy("day", "since", "rewritten_on").agg(F.count("*").alias("n"))
        if before is not None:
            names = names.where(F.col("rewritten_on") < F.lit(before))
        parts: dict = {}
        for r in names.collect():
            parts.setdefault(r.day, []).append(Part(r.rewritten_on, r.since, r.n))
        return rows, parts

    def _read(self, rows: DataFrame, parts: dict[_dt.date, list[Part]]) -> DataFrame:
        """The rows of each day's ``parts``, as a filter on folders."""
        days_of: dict = {}
        for day, known in parts.items():
            for part in known:
                days_of.setdefault((part.since, part.rewritten_on), []).append(day)
        wanted = F.lit(False)
        for (since, until), days in days_of.items():
            wanted = wanted | ((F.col("rewritten_on") == F.lit(until)) & (F.col("since") == F.lit(since)) & F.col("day").isin(days))
        return rows.where(wanted)

    def merge(self, cells: DataFrame, batch: _dt.date) -> None:
        """Merge the cells of ``batch``, the latest so far; per field the latest version wins, then the greater value."""
        day = F.coalesce(epoch_ms_to_date(row_key_time_ms("row_key")), F.lit(NO_DAY).cast("date"))
        new = cells.select("row_key", "field", F.struct("version_ts", "value").alias("last"), day.alias("day"))
        touched = {r.day: r.n for r in new.groupBy("day").agg(F.count("*").alias("n")).collect()}
        rows, stored = self._parts(before=batch)
        current = {d: parts_in_force(stored.get(d, [])) for d in touched}
        old = {d: parts_to_rewrite(current[d], n) for d, n in touched.items()}
        merged = merge_fields(_cells(self._read(rows, old)).unionByName(new))
        since = self.spark.createDataFrame([(d, min([batch, *[p.since for p in old[d]]])) for d in touched], "day date, since date")
        merged.join(F.broadcast(since), "day") \
            .select("row_key", "fields", "day", "since", F.lit(batch).alias("rewritten_on")).hint("rebalance", "day") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day", "since", "rewritten_on").parquet(self.path)
        if made_here(self.path):  # the parts just rewritten stay, so that the batch can run again
            for d in touched:
                for part in set(stored.get(d, [])) - set(current[d]):
                    delete_made(self.spark, f"{self.path}/day={d}/since={part.since}/rewritten_on={part.rewritten_on}")

    def read(self) -> DataFrame:
        """``row_key, log_time_ms, data, log_date, rewritten_on``; a field whose latest value is empty is absent."""
        rows, stored = self._parts()
        current = {d: parts_in_force(parts) for d, parts in stored.items()}
        whole = self._read(rows, {d: parts for d, parts in current.items() if len(parts) == 1})
        split = merge_fields(_cells(self._read(rows, {d: parts for d, parts in current.items() if len(parts) > 1})))
        last = self.spark.createDataFrame([(d, parts[0].rewritten_on) for d, parts in current.items()], "day date, rewritten_on date")
        filled = F.map_filter("fields", lambda _, last: last["value"] != "")
        log_time = row_key_time_ms("row_key")
        return whole.select("day", "row_key", "fields").unionByName(split).join(F.broadcast(last), "day").select(
            "row_key", log_time.alias("log_time_ms"), F.transform_values(filled, lambda _, last: last["value"]).alias("data"),
            epoch_ms_to_date(log_time).alias("log_date"), "rewritten_on")


def _cells(rows: DataFrame) -> DataFrame:
    return rows.select("row_key", F.explode("fields").alias("field", "last"), "day")


def merge_fields(cells: DataFrame) -> DataFrame:
    """``day, row_key, fields`` with the last version of each field, in one shuffle."""
    latest = cells.repartition("row_key").groupBy("day", "row_key", "field").agg(F.max("last").alias("last"))
    return latest.groupBy("day", "row_key").agg(F.map_from_entries(F.collect_list(F.struct("field", "last"))).alias("fields"))
