"""Jobs: operators composed over stored tables, each a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write
(ingest, report updates) put their output in a fresh folder under the
session's shared checkpoint folder and return the result read back.
"""
