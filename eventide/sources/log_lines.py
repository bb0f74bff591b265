"""Delivered log lines and the log files an ingest pass reads.

Log lines arrive as rows ``(path, byte_pos, line, terminated, written_at)``:
one row per line delivered from a log file, ``byte_pos`` being the offset of
the line's first byte and ``terminated`` false for the bytes so far of a last
line still being written.  Files live under ``<root>/<yyyy-MM-dd>/...``, the
folder date being the day the file was written.  A delivery may repeat a row;
rows equal in ``(path, byte_pos, terminated)`` are copies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name suffix of the files an ingest pass reads.
LOG_SUFFIX = ".log"


def folder_day(path: Column, root: str) -> Column:
    """Date of the day folder right below ``root`` (NULL when the path has none)."""
    # Every line is judged by this, so it takes neither a regular expression nor a date pattern.
    prefix = root.rstrip("/") + "/"

    def char(n: int) -> Column:
        return F.substring(path, len(prefix) + n, 1)

    # A cast alone also takes other forms, such as one digit for the day and a blank or "T" after it.
    whole = path.startswith(prefix) & (char(5) == "-") & (char(8) == "-") & char(10).between("0", "9") & (char(11) == "/")
    return F.when(whole, F.substring(path, len(prefix) + 1, 10).try_cast("date"))


def is_log_file(path: Column) -> Column:
    """True for file names ending in ``.log`` (case-sensitive), at any depth."""
    return path.endswith(LOG_SUFFIX)


def _day(since: str | _dt.date) -> _dt.date:
    return since if isinstance(since, _dt.date) else _dt.date.fromisoformat(since)


def select_log_files(lines: DataFrame, root: str, since: str | _dt.date,
                     complete_only: bool = True) -> DataFrame:
    """Rows of ``.log`` files in day folders dated on or after ``since`` minus one day.

    Adds ``day`` (the folder date).  Copies are not removed here, so that callers
    can parse and project first and shuffle only narrow rows when de-duplicating.
    The path prefix and lower bound are plain string predicates, which reach the
    Parquet scan and skip row groups of tables sorted by path.
    """
    first_day = _day(since) - _dt.timedelta(days=1)
    prefix = root.rstrip("/") + "/"
    kept = lines.where(F.col("path").startswith(prefix)) \
        .where(F.col("path") >= F.lit(prefix + first_day.isoformat()))
    if complete_only:
        kept = kept.where(F.col("terminated"))
    day = folder_day(F.col("path"), root)
    return kept.where(is_log_file(F.col("path"))) \
        .withColumn("day", day) \
        .where(F.col("day") >= F.lit(first_day))


def valid(df: DataFrame) -> DataFrame:
    """One row per ``(path, byte_pos)`` of the lines whose ``reason`` is NULL, without ``reason``.

    The filter sits above the de-duplication, where the optimizer cannot push
    it into the parse below; pushed there it would parse every line twice.
    """
    return distinct_lines(df).where(F.col("reason").isNull()).drop("reason")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(path, byte_pos)``: removes repeated deliveries of a line."""
    return df.dropDuplicates(["path", "byte_pos"])


def scan_log_files(lines: DataFrame, root: str, since: str | _dt.date) -> DataFrame:
    """The lines an ingest pass reads, each ``(path, byte_pos)`` once, with its folder day."""
    return distinct_lines(select_log_files(lines, root, since).select("path", "byte_pos", "line", "day"))


def line_end(byte_pos: Column, line: Column) -> Column:
    """Offset just past a line and its newline: its start plus UTF-8 length plus one."""
    return byte_pos + F.octet_length(line) + F.lit(1)


__all__ = ["distinct_lines", "folder_day", "is_log_file", "line_end", "scan_log_files", "select_log_files",
           "valid"]

