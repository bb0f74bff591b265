"""Log files on disk or in an object store, read in batch or tailed as a stream.

Files live under ``<root>/<yyyy-MM-dd>/...``.  Both readers produce delivered
line records ``(path, byte_pos, line, terminated, written_at)``, the shape the
rest of the library takes: ``byte_pos`` is the offset of the line's first byte,
``terminated`` is false for a last line without its newline yet,
``written_at`` is the file's modification time when it was read (in a stream: the
time at which the lines were found), and ``end_pos`` is the offset just past the line's bytes in the file, which its
text cannot tell when those bytes are not valid UTF-8.

* The batch reader splits every file into byte ranges read in parallel on the
  executors; a range starts at the first line beginning inside it and ends
  with the line that crosses its end, so every line is read exactly once.
* The stream reader's offset is the size of each ``.log`` file and a digest of the
  bytes before it.  A micro-batch reads the lines whose newline lies between the
  previous size and the present one, so a line still being written waits for
  its newline.  A file that is shorter than its offset, or has other bytes
  before it, was emptied or replaced and is read again from byte 0, however
  far it has grown since.

Only the day folders from one day before ``since`` are listed, on the driver
(names only); file contents are read by the executors.  Files are reached
through ``pyarrow.fs``, so local paths and object-store URIs both work.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Shape of the records both readers produce.
LINE_SCHEMA = ("path string, byte_pos bigint, line string, terminated boolean, written_at timestamp, "
               "end_pos bigint")

# Name suffix of the files the stream tails.
TAILED_SUFFIX = ".log"

# Largest byte range one batch task reads.
SPLIT_BYTES = 128 * 1024 * 1024

# Cost of opening a file, counted as bytes when packing small files into one task.
OPEN_COST_BYTES = 4 * 1024 * 1024

# Bytes read per step when looking back for a file's last newline.
TAIL_STEP = 64 * 1024

# Bytes before an offset that tell whether a file still has the content that was read.
DIGEST_BYTES = 1024

SOURCE_NAME = "eventide_log_tree"


def _fs(root: str):
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
    prefix = root[: len(root) - len(base)] if root.endswith(base) else ""
    return fs, base.rstrip("/"), prefix


def _first_day(since: str) -> str:
    return (_dt.date.fromisoformat(since) - _dt.timedelta(days=1)).isoformat()


def _is_day(name: str) -> bool:
    try:
        _dt.date.fromisoformat(name)
    except ValueError:
        return False
    return len(name) == 10


def list_files(root: str, since: str) -> list[tuple[str, int, float]]:
    """``(path, size, mtime)`` of every file at any depth under day folders from ``since`` minus one day."""
    import pyarrow.fs as pafs

    fs, base, prefix = _fs(root)
    first = _first_day(since)
    out = []
    for day in fs.get_file_info(pafs.FileSelector(base)):
        name = day.base_name
        if day.type != pafs.FileType.Directory or not _is_day(name) or name < first:
            continue
        for info in fs.get_file_info(pafs.FileSelector(day.path, recursive=True)):
            if info.type == pafs.FileType.File:
                out.append((prefix + info.path, info.size, info.mtime.timestamp() if info.mtime else 0.0))
    return sorted(out)


def _open(path: str):
    fs, base, _ = _fs(path)
    return fs.open_input_file(base)


def _mtime(seconds: float) -> _dt.datetime:
    return _dt.datetime.fromtimestamp(seconds, _dt.timezone.utc)


# Bytes read per step when splitting a file into lines.
READ_STEP = 1024 * 1024


def _raw_lines(f, pos: int):
    """``(offset, bytes)`` of the lines from offset ``pos`` on, each with its newline if it has one."""
    f.seek(pos)
    buf, at = b"", 0
    while True:
        nl = buf.find(b"\n", at)
        if nl < 0:
            chunk = f.read(READ_STEP)
            if not chunk:
                if at < len(buf):
                    yield pos, buf[at:]
                return
            buf, at = buf[at:] + chunk, 0
            continue
        line = buf[at:nl + 1]
        yield pos, line
        pos += len(line)
        at = nl + 1


def read_range(path: str, start: int, end: int, mtime: float | None = None):
    """Line records of the lines beginning in ``[start, end)`` of one file.

    ``mtime`` (seconds) is the file's modification time; None reads it now.
    """
    if mtime is None:
        fs, base, _ = _fs(path)
        info = fs.get_file_info(base)
        mtime = info.mtime.timestamp() if info.mtime else 0.0
    written = _mtime(mtime)
    with _open(path) as f:
        lines = _raw_lines(f, start - 1 if start > 0 else 0)
        if start > 0:
            next(lines, None)
        for pos, raw in lines:
            if pos >= end:
                break
            done = raw.endswith(b"\n")
            text = (raw[:-1] if done else raw).decode("utf-8", errors="replace")
            yield (path, pos, text, done, written, pos + len(raw))


def read_ended(path: str, start: int, end: int, mtime: float | None = None):
    """Line records of the lines whose newline lies in ``[start, end)`` of one file."""
    for record in read_range(path, complete_end(path, start), end, mtime):
        if record[3] and record[5] <= end:
            yield record


def tail_digest(path: str, size: int) -> str:
    """Digest of the last ``DIGEST_BYTES`` of a file's first ``size`` bytes; log lines differ by their times."""
    with _open(path) as f:
        f.seek(max(0, size - DIGEST_BYTES))
        return hashlib.md5(f.read(min(size, DIGEST_BYTES)), usedforsecurity=False).hexdigest()


def complete_end(path: str, size: int) -> int:
    """Offset just past the last newline in a file's first ``size`` bytes (0 if there is none)."""
    with _open(path) as f:
        hi = size
        while hi > 0:
            lo = max(0, hi - TAIL_STEP)
            f.seek(lo)
            chunk = f.read(hi - lo)
            at = chunk.rfind(b"\n")
            if at >= 0:
                return lo + at + 1
            hi = lo
    return 0


class _Ranges(InputPartition):
    """Byte ranges ``(path, start, end, mtime)`` one task reads, in order."""

    def __init__(self, ranges: list[tuple[str, int, int, float | None]]):
        super().__init__(len(ranges))
        self.ranges = ranges


def pack(ranges: list[tuple[str, int, int, float | None]], target: int) -> list[_Ranges]:
    """Group ranges into tasks of about ``target`` bytes, each file costing ``OPEN_COST_BYTES`` more."""
    tasks, current, size = [], [], 0
    for r in ranges:
        cost = r[2] - r[1] + OPEN_COST_BYTES
        if current and size + cost > target:
            tasks.append(_Ranges(current))
            current, size = [], 0
        current.append(r)
        size += cost
    if current:
        tasks.append(_Ranges(current))
    return tasks


def _read_all(partition: _Ranges):
    for path, start, end, mtime in partition.ranges:
        yield from read_range(path, start, end, mtime)


def task_bytes(sizes: list[int], split_bytes: int, parallelism: int) -> int:
    """Bytes per task: the total spread over ``parallelism`` tasks, at least one file's open cost,
    at most ``split_bytes``."""
    total = sum(sizes) + OPEN_COST_BYTES * len(sizes)
    return min(split_bytes, max(total // max(parallelism, 1), OPEN_COST_BYTES))


class _BatchReader(DataSourceReader):
    def __init__(self, root: str, since: str, split_bytes: int, parallelism: int):
        self.root, self.since = root, since
        self.split_bytes, self.parallelism = split_bytes, parallelism

    def partitions(self):
        files = list_files(self.root, self.since)
        target = task_bytes([f[1] for f in files], self.split_bytes, self.parallelism)
        ranges = []
        for path, size, mtime in files:
            for start in range(0, max(size, 1), target):
                ranges.append((path, start, min(size, start + target), mtime))
        return pack(ranges, target)

    def read(self, partition):
        yield from _read_all(partition)


class _StreamReader(DataSourceStreamReader):
    """Offsets are ``{path: [size, digest of the bytes before it]}``."""

    def __init__(self, root: str, since: str):
        self.root, self.since = root, since
        self.known: dict[str, tuple] = {}  # files that have not changed are not opened again

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        found = {}
        for path, size, mtime in list_files(self.root, self.since):
            if path.endswith(TAILED_SUFFIX):
                seen = self.known.get(path)
                found[path] = seen if seen and seen[:2] == (size, mtime) else (size, mtime, tail_digest(path, size))
        self.known = found
        return {path: [size, digest] for path, (size, _, digest) in found.items()}

    def partitions(self, start: dict, end: dict):
        # One time for the whole batch: a replacement may carry an older one than the file it replaces.
        ranges, now = [], time.time()
        for path, (stop, digest) in end.items():
            begin, before = start.get(path, [0, None])
            if [stop, digest] == [begin, before]:
                continue
            if stop <= begin or begin and tail_digest(path, begin) != before:
                begin = 0
            ranges += [(path, at, min(at + SPLIT_BYTES, stop), now) for at in range(begin, stop, SPLIT_BYTES)]
        return pack(ranges, SPLIT_BYTES)

    def read(self, partition):
        for path, start, end, mtime in partition.ranges:
            yield from read_ended(path, start, end, mtime)

    def commit(self, end: dict) -> None:
        return None


class LogTreeSource(DataSource):
    """Options: ``root`` (the log tree), ``since`` (``yyyy-MM-dd``), ``splitBytes`` (largest batch
    range) and ``parallelism`` (tasks to spread a small tree over)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options["root"], self.options["since"],
                            int(self.options.get("splitBytes", SPLIT_BYTES)),
                            int(self.options.get("parallelism", 1)))

    def streamReader(self, schema):
        return _StreamReader(self.options["root"], self.options["since"])


def register(spark: SparkSession) -> None:
    """Make the log-tree source known to ``spark`` (its code travels to the executors by value)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LogTreeSource)


def read_log_tree(spark: SparkSession, root: str, since: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every line of the files under day folders of ``root`` from ``since`` minus one day."""
    register(spark)
    return spark.read.format(SOURCE_NAME).option("root", root).option("since", since) \
        .option("splitBytes", str(split_bytes)) \
        .option("parallelism", str(spark.sparkContext.defaultParallelism)).load()


def log_tree_stream(spark: SparkSession, root: str, since: str) -> DataFrame:
    """Complete lines appended to the files under ``root``, as a stream."""
    register(spark)
    return spark.readStream.format(SOURCE_NAME).option("root", root).option("since", since).load()
