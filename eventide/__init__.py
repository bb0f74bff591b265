"""eventide: product analytics over JSON event logs, built on Spark DataFrames.

The library ingests log lines into a keyed event log, keeps a user table and
maintains per-app daily page views, exact unique visitors and 3/5/7-day
retention, in batch or as Structured Streaming jobs.  Every operator is a
``DataFrame -> DataFrame`` function; the jobs in ``eventide.plans`` and
``eventide.streaming`` compose them over stored tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
