"""Reading the stored tables a job works on from a folder of Parquet tables, and tables without rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """No rows of ``schema``, in a form that Spark drops from joins and unions before it runs them."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
