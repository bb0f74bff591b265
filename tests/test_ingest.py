"""Batch ingest reads and parses each line once and stores it once."""

from pyspark.sql import functions as F

from eventide.operators.ingest import ingest, read_event_log, read_rejects
from eventide.session import job_dir


def test_each_line_is_parsed_and_stored_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(line: str) -> str:
        seen.add(1)
        return line

    # Made-up lines: four events and one reject, each delivered twice.
    lines = [f'{{"time":{1759708800000 + n},"data":{{"uid":"user000{n}"}}}}' for n in range(4)] + ["no event"]
    rows = [("/logs/2025-10-06/a.log", n, line, True) for n, line in enumerate(lines)] * 2
    delivered = spark.createDataFrame(rows, "path string, byte_pos long, line string, terminated boolean") \
        .withColumn("written_at", F.timestamp_millis(F.lit(1759708900000))) \
        .withColumn("line", F.udf(count).asNondeterministic()("line"))
    out = ingest(delivered, "/logs", "2025-10-06", f"{job_dir(spark, 'ingest')}/log")
    assert seen.value == len(rows)
    assert sorted(r.data["uid"] for r in read_event_log(spark, out).collect()) == [f"user000{n}" for n in range(4)]
    assert [tuple(r) for r in read_rejects(spark, out).collect()] == [("/logs/2025-10-06/a.log", 4, "no event", "json")]
