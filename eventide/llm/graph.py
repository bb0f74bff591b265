"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import job_dir


def fewer_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with the same components, of which each node keeps one to a smaller node.

    Its other smaller neighbours are linked to the smallest instead.  In a large group most nodes have
    the same few neighbours, so what is left grows with the nodes, not with nodes times neighbours.
    """
    smallest = F.min("b").over(Window.partitionBy("a"))
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return (ordered.select("a", "b", smallest.alias("low"))
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of a link ``a, b``; ``root`` is the smallest node of its component.

    Every round each node takes the smallest root among its neighbours' and then that root's own
    root, so long chains shrink by half.  Each round's table is written to the shared folder.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    few = stored(fewer_links(links), "few")
    both = stored(few.union(few.select("b", "a")).toDF("node", "next"), "links")
    roots = stored(both.groupBy("node").agg(F.min("next").alias("root"))
                   .select("node", F.least("node", "root").alias("root"), F.lit(True).alias("moved")), "0")
    step = 0
    while not roots.where("moved").isEmpty():
        step += 1
        near = (both.join(roots.select(F.col("node").alias("next"), "root"), "next")
                .groupBy("node").agg(F.min("root").alias("near")))
        nearer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        jump = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = nearer.join(jump, "near").select(
            "node", F.col("far").alias("new"), (F.col("far") != F.col("root")).alias("moved"))
        roots = stored(moved.withColumnRenamed("new", "root").select("node", "root", "moved"), str(step))
    return roots.select("node", "root")
