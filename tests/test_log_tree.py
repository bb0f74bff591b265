"""Reading and tailing log files on disk, on small made-up files."""

import datetime as dt
import json
import os
import tempfile

from eventide.sources.log_tree import log_tree_stream, read_log_tree
from eventide.streaming.live import LivePipeline, start_stream
from tests.conftest import spark_rows


def _line(n: int) -> str:
    # Made-up event for the test.
    ms = 1_760_918_400_000 + n * 1000
    return json.dumps({"time": ms, "data": {"type": "view", "aid": "1", "uid": f"user{n:06d}"}})


def _tree():
    root = tempfile.mkdtemp(prefix="tree-")
    files = {
        "2025-10-20/h1/a.log": (_line(1) + "\n" + "  \r\n" + _line(2) + "\n" + _line(3)[:7]).encode(),
        "2025-10-20/h1/_tmp/b.log": (_line(4) + "\n").encode(),
        "2025-10-20/h1/c.txt": (_line(5) + "\n").encode(),
        "2025-09-01/h1/old.log": (_line(6) + "\n").encode(),
        "notes/h1/x.log": (_line(7) + "\n").encode(),
    }
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    return root


def test_batch_read_splits_lines_exactly(spark):
    root = _tree()
    rows = read_log_tree(spark, root, "2025-10-01", split_bytes=64).select("path", "byte_pos", "line", "terminated")
    a, b = f"{root}/2025-10-20/h1/a.log", f"{root}/2025-10-20/h1/_tmp/b.log"
    p1 = len(_line(1)) + 1
    p2 = p1 + 4
    p3 = p2 + len(_line(2)) + 1
    want = [(a, 0, _line(1), True), (a, p1, "  \r", True), (a, p2, _line(2), True), (a, p3, _line(3)[:7], False),
            (b, 0, _line(4), True), (f"{root}/2025-10-20/h1/c.txt", 0, _line(5), True)]
    assert spark_rows(rows) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def _tail(spark, root):
    """A pipeline over the tree, a function that takes in what has arrived, and one that lists the users."""
    work = tempfile.mkdtemp(prefix="tail-")
    pipeline = LivePipeline(spark, os.path.join(work, "out"), root, "2025-10-01")

    def drain():
        query = start_stream(log_tree_stream(spark, root, "2025-10-01"), pipeline, os.path.join(work, "cp"))
        query.processAllAvailable()
        query.stop()

    def uids():
        return sorted(r[0] for r in pipeline.event_log().selectExpr("data['uid']").collect())

    return pipeline, drain, uids


def test_tail_goes_on_after_broken_text_and_older_replacements(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    a = os.path.join(root, "2025-10-20/h1/a.log")
    os.makedirs(os.path.dirname(a))
    _, drain, uids = _tail(spark, root)
    with open(a, "wb") as f:
        f.write(_line(1).encode() + b"\n" + b"\xff" * 99 + b"\n")  # made-up bytes that are no UTF-8
    drain()
    with open(a, "ab") as f:
        f.write(_line(2).encode() + b"\n")
    drain()
    assert uids() == ["user000001", "user000002"]
    with open(a, "wb") as f:
        f.write(_line(3).encode() + b"\n")
    os.utime(a, (1_000_000_000,) * 2)
    drain()
    assert uids() == ["user000001", "user000002", "user000003"]


def test_tail_holds_partial_lines_and_rereads_replaced_files(spark):
    root = _tree()
    a = os.path.join(root, "2025-10-20/h1/a.log")
    pipeline, drain, uids = _tail(spark, root)

    drain()
    assert uids() == ["user000001", "user000002", "user000004"]
    with open(a, "ab") as f:
        f.write(_line(3)[7:].encode() + b"\n")
    drain()
    assert uids() == ["user000001", "user000002", "user000003", "user000004"]
    with open(a, "wb") as f:
        f.write((_line(8) + "\n").encode())
    os.utime(a, (dt.datetime.now().timestamp() + 60,) * 2)
    drain()
    assert uids() == ["user000001", "user000002", "user000003", "user000004", "user000008"]
    assert spark_rows(pipeline.rejects().select("reason")) == [("blank",)]


def test_tail_rereads_files_that_were_emptied_and_outgrew_their_size(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    a = os.path.join(root, "2025-10-20/h1/a.log")
    os.makedirs(os.path.dirname(a))
    _, drain, uids = _tail(spark, root)
    # Each content is longer than the one before it, but for the last, which is as long; all open with one line.
    for users in ([1, 2], [1, 3, 4], [1, 5, 6, 7], [1, 8, 6, 7]):
        with open(a, "w") as f:
            f.write("".join(_line(n) + "\n" for n in users))
        drain()
        with open(a, "a") as f:
            f.write(_line(users[-1] + 90) + "\n")
        drain()
    want = [1, 2, 92, 1, 3, 4, 94, 1, 5, 6, 7, 97, 1, 8, 6, 7, 97]
    assert uids() == sorted(f"user{n:06d}" for n in want)
