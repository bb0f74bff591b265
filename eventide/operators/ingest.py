"""Batch ingest of log lines into the keyed event log and the quarantine.

One pass parses every line and writes good events and rejected lines into one
table partitioned by ``kind`` (``event`` or ``reject``) and ``log_date``.  A
single shuffle on ``kind``, ``log_date`` and the first character of the row key
both removes repeated deliveries (copies share all of them) and lays each day out
in a few files sorted by row key, so time-range reads prune day folders and bucket
reads skip files and row groups by their key statistics.  Nothing is sampled to
find range bounds, so no line is parsed twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.parse import parse_lines, typed_events, with_row_key
from eventide.sources.log_lines import select_log_files

EVENT_COLUMNS = ["row_key", "log_time_ms", "data", "log_date"]
REJECT_COLUMNS = ["path", "byte_pos", "value", "reason"]

# Parts the rejected lines, which have no row key, are spread over.
REJECT_PARTS = 16

# Columns of the stored lines; the last two name their folders.
STORED_SCHEMA = """row_key string, log_time_ms long, data map<string,string>, payload_time_ms long, path string,
    byte_pos long, written_at timestamp, value string, reason string, day date, kind string, log_date date"""

# Typed event columns read back from a stored log.
TYPED_COLUMNS = ["path", "byte_pos", "log_time_ms", "time_ms", "date", "type", "aid", "uid", "tid", "ip"]

# Lineage columns kept with each stored event: where and when it was written.
LINEAGE_COLUMNS = ["path", "byte_pos", "written_at"]


def keyed_lines(lines: DataFrame, root: str, since: str | _dt.date, tz: str = "UTC") -> DataFrame:
    """Parsed ``.log`` lines, each tagged ``kind`` and, when good, keyed.

    Not yet de-duplicated: ``kind, log_date, row_key, path, byte_pos`` together
    identify a delivered line.
    """
    return judge_lines(select_log_files(lines, root, since), tz)


def judge_lines(selected: DataFrame, tz: str = "UTC", keep: Sequence[str] = ()) -> DataFrame:
    """Parse selected lines: good ones become keyed events, others rejects with a reason.

    ``keep`` names further columns of the lines to carry along.
    """
    parsed = with_row_key(parse_lines(selected), tz)
    good = F.col("reason").isNull()
    return parsed.select(
        F.when(good, F.lit("event")).otherwise(F.lit("reject")).alias("kind"),
        F.when(good, F.col("log_date")).alias("log_date"),
        F.when(good, F.col("row_key")).alias("row_key"),
        "log_time_ms", "data", "payload_time_ms", "path", "byte_pos", "written_at",
        F.when(~good, F.col("line")).alias("value"), "reason", "day", *keep)


def ingest(lines: DataFrame, root: str, since: str | _dt.date, out: str, tz: str = "UTC") -> str:
    """Write the event log and the quarantine of rejected lines under ``out``.

    Rerunning on the same input rewrites the same rows (overwrite mode).
    """
    part = F.coalesce(F.substring("row_key", 1, 1), F.pmod(F.hash("path", "byte_pos"), F.lit(REJECT_PARTS)).cast("string"))
    rows = keyed_lines(lines, root, since, tz).withColumn("_part", part).repartition("kind", "log_date", "_part")
    # One sort serves both finding the copies and laying out the files.
    copies = Window.partitionBy("kind", "log_date", "row_key", "path", "byte_pos", "_part").orderBy("written_at")
    rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_part", "_copy") \
        .sortWithinPartitions("kind", "log_date", "row_key") \
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind", "log_date").parquet(out)
    return out


def stored_lines(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Stored lines of one ``kind``; none if the log has no such line."""
    return spark.read.schema(STORED_SCHEMA).parquet(out).where(F.col("kind") == kind)


def read_event_log(spark: SparkSession, out: str, lineage: bool = False, typed: bool = False,
                   tz: str = "UTC") -> DataFrame:
    """The stored event log: ``row_key, log_time_ms, data, log_date`` (and lineage).

    ``typed`` gives the typed event columns and ``log_date`` instead.  A filter
    on ``log_date`` reads only those day folders.
    """
    df = stored_lines(spark, out, "event")
    if typed:
        return typed_events(df, tz).select("log_date", *TYPED_COLUMNS)
    return df.select(*EVENT_COLUMNS, *(LINEAGE_COLUMNS if lineage else []))


def read_log_events(spark: SparkSession, out: str, tz: str = "UTC", day=None) -> DataFrame:
    """Typed events (``path, byte_pos, log_time_ms, time_ms, date, type, aid, uid, tid, ip``) of a stored log.

    ``day`` limits the read to one ``log_date`` folder.
    """
    df = stored_lines(spark, out, "event")
    if day is not None:
        df = df.where(F.col("log_date") == F.lit(day))
    return typed_events(df, tz).select(*TYPED_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The stored quarantine: ``path, byte_pos, value, reason`` of rejected lines."""
    return stored_lines(spark, out, "reject").select(*REJECT_COLUMNS)
