"""Replay-safe state of incremental jobs: Parquet tables written per batch id, folded now and then.

A job that runs batch after batch (a streaming ``foreachBatch`` or a loop over
time ranges) writes whatever batch ``N`` derives under ``batch_id=N`` of a
store table, replacing that partition when the batch runs again.  A batch
reads state only from batches below its own, so repeating a batch (after a
crash between writing and committing, or a replayed streaming epoch) gives
exactly the rows of its first run instead of adding them twice.  Tables can
also be partitioned by report date, so that a batch reads only the earlier
state of the dates it touches.

``fold`` merges all state so far into one snapshot.  Batches after it are stored
beside it, and read that snapshot and each other, never the batches folded
into it.  A snapshot counts once the table of snapshots names it, which is the
last thing written, so a failed fold changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from eventide.session import delete_made, made_here, run_together
from eventide.tables import empty_table


# The snapshot before any fold: batches count from 0.
NO_SNAPSHOT = -1


class BatchStore:
    """Tables of per-batch rows under one folder, each with a fixed schema.

    ``schemas`` maps a table name to its DDL; names in ``by_date`` are also
    partitioned by their ``date`` column.  ``folds`` maps a name to a function that
    reduces the rows of a snapshot, for tables that need not keep them all.
    One job at a time may write to a folder.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str],
                 by_date: Iterable[str] = (), folds: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.schemas, self.by_date, self.folds = dict(schemas), set(by_date), dict(folds or {})
        named = self._read(f"{self.path}/snapshots", "folded_to bigint, at bigint")
        self.snapshots = sorted(row.folded_to for row in named.select("folded_to").distinct().collect())

    def declare(self, name: str, schema: str) -> None:
        """Add table ``name``; a name that another table has raises ``ValueError``."""
        if self.schemas.setdefault(name, schema) != schema:
            raise ValueError(f"table {name} exists with other columns")

    def _schema(self, name: str, with_batch: bool = False) -> T.StructType:
        return T.StructType.fromDDL(self.schemas[name] + (", batch_id bigint" if with_batch else ""))

    def _snapshot(self, before: int | None) -> int:
        """The latest snapshot that holds only batches below ``before``."""
        return max((s for s in self.snapshots if before is None or s < before), default=NO_SNAPSHOT)

    def _at(self, name: str, snapshot: int) -> str:
        """Folder of the batches written since ``snapshot``."""
        return f"{self.path}/{name}/since={snapshot}"

    def _read(self, path: str, schema: T.StructType | str) -> DataFrame:
        """The rows stored at ``path``; none before anything was written there."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty_table(self.spark, schema)

    def _save(self, name: str, df: DataFrame, path: str) -> None:
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self._schema(name).fields])
        if name in self.by_date:  # few files for each date, but no task gets all of a large one
            rows = rows.hint("rebalance", "date")
        # The whole folder is replaced, also dates that the new rows no longer have.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*(["date"] if name in self.by_date else [])).parquet(path)

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id``'s rows of table ``name`` with ``df``."""
        self._save(name, df, f"{self._at(name, self._snapshot(batch_id))}/batch_id={batch_id}")

    def read(self, name: str, before: int | None = None, upto: int | None = None,
             only: int | None = None, dates: list | None = None, keep_batch: bool = False) -> DataFrame:
        """Rows of ``name`` from batches below ``before``, up to ``upto`` or of batch ``only``.

        ``dates`` keeps only those report dates (folders of date-partitioned tables);
        ``keep_batch`` keeps the ``batch_id`` column, in which a snapshot's rows have that of its last batch.
        """
        # A batch that runs again after it was folded reads what it read the first time.
        last = next((n for n in (only, upto, before) if n is not None), None)
        snapshot, schema = self._snapshot(last), self._schema(name, True)
        df = self._read(self._at(name, snapshot), schema)
        if only is not None:
            df = df.where(F.col("batch_id") == only)
        elif snapshot != NO_SNAPSHOT:
            folded = self._read(f"{self.path}/{name}/folded={snapshot}", self._schema(name))
            df = df.unionByName(folded.withColumn("batch_id", F.lit(snapshot).cast("long")))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        if dates is not None:
            df = df.where(F.col("date").isin(dates))
        return df if keep_batch else df.drop("batch_id")

    def fold(self, batch_id: int) -> None:
        """Merge all state up to ``batch_id``, the latest batch, into one snapshot.

        Folding again replaces the snapshot with the same rows.  The snapshot before and its batches stay,
        so that the latest batch can run again; older ones go if this process made them.
        """
        def merge(name: str) -> None:
            rows = self.read(name, upto=batch_id)
            self._save(name, self.folds.get(name, lambda df: df)(rows), f"{self.path}/{name}/folded={batch_id}")

        run_together(*[partial(merge, name) for name in self.schemas])
        if batch_id not in self.snapshots:
            self.spark.range(1).select(F.lit(batch_id).cast("long").alias("folded_to"), F.unix_millis(F.now()).alias("at")) \
                .coalesce(1).write.mode("append").parquet(f"{self.path}/snapshots")
            self.snapshots = sorted([*self.snapshots, batch_id])
        replaced = [NO_SNAPSHOT, *self.snapshots][:-2]
        for snapshot in replaced[-1:] if made_here(self.path) else []:
            for name in self.schemas:
                delete_made(self.spark, self._at(name, snapshot))
                delete_made(self.spark, f"{self.path}/{name}/folded={snapshot}")

    def last_batch(self, name: str) -> int | None:
        """The latest batch that wrote rows to ``name``, or that was folded; None before any."""
        return self.read(name, keep_batch=True).agg(F.max("batch_id")).first()[0]


def batch_dates(batch: DataFrame, col: str = "date") -> list:
    """The distinct report dates of a batch (a handful of values per batch)."""
    return [r[0] for r in batch.select(col).distinct().collect()]
