"""Live ingest and live indicators over a stream of delivered log lines.

Collectors deliver log lines as records ``(path, byte_pos, line, terminated,
written_at)``: the bytes appended to a log file, a record with ``terminated``
false being the start of a last line still being written.  ``LivePipeline``
is a ``foreachBatch`` function that, per micro-batch:

1. keeps complete lines of ``.log`` files in day folders that were written after
   the last line ingested from their file, or further on in the same write (so
   a re-delivered record is never ingested twice, and a file that was emptied is
   read again from byte 0, however often and however far it has grown since);
2. writes its events to the event log (partitioned by ``log_date``) and its
   rejected lines with their reason to the quarantine, and saves the offsets
   the batch reached;
3. runs the live indicator steps over the batch's new events;
4. folds the state of all batches into one snapshot now and then.

Every write goes under the micro-batch id and replaces that batch's earlier
output, and every step reads state only from earlier batches, so a replayed
epoch changes nothing.  The streaming checkpoint decides which records each
epoch holds, so stops and restarts neither lose nor repeat a record.  State is
Parquet in the shared folder, so a lost executor only costs a task retry.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import epoch_ms_to_date
from eventide.operators import indicators
from eventide.operators.dedup import first_rows, latest_so_far, null_safe_on, occurrence_number
from eventide.operators.ingest import EVENT_COLUMNS, LINEAGE_COLUMNS, REJECT_COLUMNS, judge_lines
from eventide.operators.parse import typed_events
from eventide.sources.log_lines import line_end, select_log_files
from eventide.streaming.store import BatchStore, batch_dates
from eventide.streaming.users import update_users, users_as_of
from eventide.tables import empty_table

# Arrival order of delivered lines.
ARRIVAL = ["written_at", "path", "byte_pos"]

# Typed event columns the live steps read.
LIVE_EVENT_COLUMNS = ["path", "byte_pos", "written_at", "log_time_ms", "time_ms", "date",
                      "type", "aid", "uid", "tid", "ip"]

# How far each file was read: its last complete line, where that ends and when it was written.
OFFSET_SCHEMA = "path string, last_written timestamp, last_pos bigint, end_pos bigint"

# Batches after which the state is folded into a snapshot.
FOLD_EVERY = 7

# Stored event log and quarantine rows of the live pipeline, partition columns last.
LOG_SCHEMA = ("row_key string, log_time_ms bigint, data map<string,string>, payload_time_ms bigint, "
              "path string, byte_pos bigint, written_at timestamp, value string, reason string, day date, end_pos bigint, "
              "kind string, log_date date, batch_id bigint")


def latest_offsets(offsets: DataFrame) -> DataFrame:
    """One row per file: how far it was read last."""
    last = F.max(F.struct("last_written", "last_pos", "end_pos"))
    return offsets.groupBy("path").agg(last.alias("_last")).select("path", "_last.*")


def sum_by(keys: Sequence[str], *counters: str):
    """A fold that adds up ``counters`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counters])


def greatest_by(keys: Sequence[str], value: str):
    """A fold that keeps each key's greatest ``value``."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(value).alias(value))


def arrival_order() -> list:
    """Sort fields of arrival order, led by whole milliseconds so running counts can chunk by time."""
    return [F.unix_millis("written_at"), *[F.col(c) for c in ARRIVAL]]


class LiveStep:
    """One live indicator: its state tables and what it does with a batch's new events.

    ``folds`` says how the rows of a table shrink when batches are folded together.
    """

    schemas: dict[str, str] = {}
    by_date: set[str] = set()
    folds: dict = {}

    def run(self, store: BatchStore, events: DataFrame, batch_id: int, dates: list) -> None:
        raise NotImplementedError

    def result(self, store: BatchStore) -> DataFrame:
        raise NotImplementedError


class FirstOccurrence(LiveStep):
    """Each ``(date, aid, uid)`` key once, with its first arriving event (NULL matches NULL).

    Without ``grace`` a key is remembered for as long as the state is kept.  With it, events written
    ``grace`` or more after the end of their date are too late and never count, and the keys of
    a date are forgotten at the first fold after that moment, so the state stops growing.
    """

    schemas = {"first_seen": "date date, aid string, uid string, path string, byte_pos bigint",
               "seen": "date date, aid string, uid string, written_at timestamp"}
    by_date = {"seen"}
    keys = ["date", "aid", "uid"]

    def __init__(self, grace: _dt.timedelta | None = None):
        self.grace = grace
        self.folds = {"seen": self._still_open} if grace else {}

    def _open_until(self) -> Column:
        """The moment from which events of ``date`` are too late."""
        return F.timestamp_seconds((F.unix_date("date") + 1).cast("long") * 86_400 + int(self.grace.total_seconds()))

    def _still_open(self, seen: DataFrame) -> DataFrame:
        return seen.where(self._open_until() > F.lit(seen.agg(F.max("written_at")).first()[0]))

    def run(self, store, events, batch_id, dates):
        if self.grace:
            events = events.where(F.col("written_at") < self._open_until())
        firsts = first_rows(events, self.keys, arrival_order(), ["path", "byte_pos", "written_at"])
        seen = store.read("seen", before=batch_id, dates=dates).select(*self.keys)
        new = firsts.join(seen, null_safe_on(firsts, seen, self.keys), "left_anti").persist()
        store.write("first_seen", new, batch_id)
        store.write("seen", new, batch_id)
        new.unpersist()

    def result(self, store):
        return store.read("first_seen")


class OccurrenceNumbers(LiveStep):
    """Tag each arriving event with ``n``: 1 plus the earlier arrivals of its ``(date, uid)`` key."""

    schemas = {"numbered": "path string, byte_pos bigint, written_at timestamp, date date, uid string, n bigint",
               "key_counts": "date date, uid string, n bigint"}
    by_date = {"key_counts"}
    keys = ["date", "uid"]
    folds = {"key_counts": greatest_by(keys, "n")}

    def run(self, store, events, batch_id, dates):
        prior = store.read("key_counts", before=batch_id, dates=dates) \
            .groupBy(*self.keys).agg(F.max("n").alias("prior_n"))
        arrived = events.withColumn("_arrival_ms", F.unix_millis("written_at"))
        order = ["_arrival_ms", *ARRIVAL]
        tagged = occurrence_number(arrived, self.keys, order, time_col="_arrival_ms", prior=prior)
        store.write("numbered", tagged, batch_id)
        done = store.read("numbered", only=batch_id)
        store.write("key_counts", done.groupBy(*self.keys).agg(F.max("n").alias("n")), batch_id)

    def result(self, store):
        return store.read("numbered")


class LivePvUv(LiveStep):
    """Page views and exact unique visitors per app and day, updated per batch.

    A batch adds its events to page views and its never-seen ``(date, aid,
    uid)`` keys to visitors; the report is the sum of the batches' deltas.
    """

    schemas = {"visitors": "date date, aid string, uid string",
               "pv_uv": "aid string, date date, pv bigint, uv bigint"}
    by_date = {"visitors"}
    keys = ["date", "aid", "uid"]
    folds = {"pv_uv": sum_by(["aid", "date"], "pv", "uv")}

    def run(self, store, events, batch_id, dates):
        keys = events.select(*self.keys).distinct()
        seen = store.read("visitors", before=batch_id, dates=dates)
        store.write("visitors", keys.join(seen, null_safe_on(keys, seen, self.keys), "left_anti"), batch_id)
        new = store.read("visitors", only=batch_id)
        zero = F.lit(0).cast("long")
        pv = events.groupBy("aid", "date").agg(F.count(F.lit(1)).alias("pv")).withColumn("uv", zero)
        uv = new.groupBy("aid", "date").agg(F.count(F.lit(1)).alias("uv")).withColumn("pv", zero)
        deltas = pv.unionByName(uv).groupBy("aid", "date").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
        store.write("pv_uv", deltas, batch_id)

    def result(self, store):
        return store.read("pv_uv").groupBy("aid", "date") \
            .agg(F.sum("pv").cast("long").alias("pv"), F.sum("uv").cast("long").alias("uv"))


class LiveUsers(LiveStep):
    """The user table kept current from arriving registrations.

    Users are ordered by registration time (not arrival), later ones winning column
    by column and NULL never erasing a value.  A batch stores the users it changed; the
    table is the starting users with those changes.
    """

    schemas = {"users": indicators.USER_STATE_SCHEMA}
    folds = {"users": indicators.merge_states}

    def __init__(self, base_users: DataFrame | None = None):
        self.base_users = base_users

    def run(self, store, events, batch_id, dates):
        update_users(store, indicators.select_registrations(events), batch_id, self.base_users)

    def result(self, store):
        return users_as_of(store, self.base_users).drop("reg_date")


class LiveRetention(LiveStep):
    """Retention as events arrive one by one.

    An event counts once: when it is the first arrival of its ``(date, uid)``
    (NULL users are dropped).  Its registration is the latest by time among the
    user's ``register`` events that arrived no later than the event itself.
    Per app and day, ``come<N>`` counts events whose date is exactly N days
    after that registration's date; days with counted events but no match
    give zeros.
    """

    schemas = {
        "registered": "uid string, reg_time_ms bigint",
        "active": "date date, uid string, aid string, reg_time_ms bigint",
        "retention": "aid string, date date, come3 bigint, come5 bigint, come7 bigint",
    }
    by_date = {"active"}
    days = indicators.RETENTION_DAYS
    folds = {"registered": greatest_by(["uid"], "reg_time_ms"),
             "retention": sum_by(["aid", "date"], *[f"come{n}" for n in days])}

    def run(self, store, events, batch_id, dates):
        users = with_registration_so_far(events.where(F.col("uid").isNotNull()))
        store.write("registered", users.where(F.col("reg_time_ms").isNotNull())
                    .groupBy("uid").agg(F.max("reg_time_ms").alias("reg_time_ms")), batch_id)

        firsts = first_rows(users, ["date", "uid"], arrival_order(), ["aid", "reg_time_ms"])
        seen = store.read("active", before=batch_id, dates=dates).select("date", "uid")
        store.write("active", firsts.join(seen, ["date", "uid"], "left_anti"), batch_id)

        active = store.read("active", only=batch_id)
        earlier = store.read("registered", before=batch_id).join(active.select("uid").distinct(), "uid", "left_semi") \
            .groupBy("uid").agg(F.max("reg_time_ms").alias("_earlier"))
        reg_time = F.greatest("reg_time_ms", "_earlier")
        kept = active.join(earlier, "uid", "left").withColumn("reg_date", epoch_ms_to_date(reg_time))
        store.write("retention", indicators.retention_counts(kept, self.days), batch_id)

    def result(self, store):
        return self.folds["retention"](store.read("retention"))


def with_registration_so_far(events: DataFrame) -> DataFrame:
    """Add ``reg_time_ms``: the latest registration time of the user when the event arrived, its own included.

    An older registration that arrives late replaces nothing, and one that arrives after the
    event does not count for it.  Events of NULL users and of users not registered yet get NULL.
    """
    registered = F.when(F.col("type") == indicators.REGISTER_TYPE, F.col("time_ms"))
    return latest_so_far(events.withColumn("_arrival_ms", F.unix_millis("written_at")), ["uid"],
                         ["_arrival_ms", *ARRIVAL], registered, "_arrival_ms", "reg_time_ms").drop("_arrival_ms")


class LivePipeline:
    """``foreachBatch`` function: ingest a micro-batch of delivered lines, then run live steps.

    ``out`` receives the event log and quarantine (``kind=event`` and
    ``kind=reject``, then ``log_date``, then ``batch_id``) and the state store
    (``state``).
    """

    def __init__(self, spark: SparkSession, out: str, root: str, since: str | _dt.date,
                 steps: Sequence[LiveStep] = (), tz: str = "UTC", fold_every: int = FOLD_EVERY):
        self.spark, self.out, self.fold_every = spark, out.rstrip("/"), fold_every
        self.root, self.since, self.tz = root, since, tz
        self.steps = list(steps)
        schemas, by_date, folds = {"file_offsets": OFFSET_SCHEMA}, set(), {"file_offsets": latest_offsets}
        for step in self.steps:
            schemas.update(step.schemas)
            by_date |= step.by_date
            folds.update(step.folds)
        self.store = BatchStore(spark, f"{self.out}/state", schemas, by_date, folds)
        empty_table(spark, LOG_SCHEMA).write.mode("append") \
            .partitionBy("kind", "log_date", "batch_id").parquet(f"{self.out}/log")

    def new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Complete ``.log`` lines of the batch not yet ingested, each once."""
        lines = select_log_files(batch, self.root, self.since)
        saved = latest_offsets(self.store.read("file_offsets", before=batch_id)).drop("end_pos")
        unread = F.col("last_written").isNull() | (F.struct("written_at", "byte_pos") > F.struct("last_written", "last_pos"))
        # Copies are rare, so they are looked for only after the shuffle, which brings them together.
        line = ["path", "byte_pos", "written_at"]
        copies = Window.partitionBy(*line).orderBy("line")
        return lines.join(saved, "path", "left").where(unread).drop("last_written", "last_pos").repartition(*line) \
            .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        end = line_end(F.col("byte_pos"), F.col("line"))
        if "end_pos" in batch.columns:
            end = F.coalesce(F.col("end_pos"), end)
        # Every task writes a file for each day it has lines of, which takes longer than parsing them. So the
        # lines of a day are brought together first; only a large day is shared by several tasks.
        # The batch id is added after that, so that Spark can use its compiled parsing code for all batches.
        judge_lines(self.new_lines(batch, batch_id).withColumn("end_pos", end), self.tz, keep=["end_pos"]) \
            .hint("rebalance", "kind", "log_date").withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("kind", "log_date", "batch_id").parquet(f"{self.out}/log")
        ends = self._log().where(F.col("batch_id") == batch_id) \
            .select("path", F.col("written_at").alias("last_written"), F.col("byte_pos").alias("last_pos"), "end_pos")
        self.store.write("file_offsets", latest_offsets(ends), batch_id)
        if self.steps:
            self._run_steps(batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self.store.fold(batch_id)

    def _run_steps(self, batch_id: int) -> None:
        events = self.batch_events(batch_id).persist()
        try:
            dates = batch_dates(events)
            for step in self.steps:
                step.run(self.store, events, batch_id, dates)
        finally:
            events.unpersist()

    def _log(self, kind: str | None = None) -> DataFrame:
        log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.out}/log")
        return log if kind is None else log.where(F.col("kind") == kind)

    def batch_events(self, batch_id: int) -> DataFrame:
        """Typed events ingested by batch ``batch_id``, with their arrival columns."""
        stored = self._log("event").where(F.col("batch_id") == batch_id)
        return typed_events(stored, self.tz).select(*LIVE_EVENT_COLUMNS)

    def event_log(self, lineage: bool = False) -> DataFrame:
        """The event log written so far: ``row_key, log_time_ms, data, log_date``.

        ``lineage`` adds the file, the offset and the time at which each line was written.
        """
        return self._log("event").select(*EVENT_COLUMNS, *(LINEAGE_COLUMNS if lineage else []))

    def rejects(self) -> DataFrame:
        """The quarantine written so far: ``path, byte_pos, value, reason``."""
        return self._log("reject").select(*REJECT_COLUMNS)


def start_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = False,
                 every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``handler`` (a ``foreachBatch`` function), checkpointed at ``checkpoint``.

    ``available_now`` drains what has arrived and stops; otherwise the query
    runs with a processing-time trigger of ``every`` (default: as fast as
    batches complete).  ``StreamingQuery.stop()`` ends it gracefully; a restart
    with the same checkpoint resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


__all__ = ["ARRIVAL", "FirstOccurrence", "LivePipeline", "LivePvUv", "LiveRetention", "LiveStep",
           "LiveUsers", "OccurrenceNumbers", "start_stream", "with_registration_so_far"]
