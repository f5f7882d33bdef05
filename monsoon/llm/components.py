"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``. In each round a node takes the smallest label among its
    neighbours and then that label's own label, which halves long chains. Labels are written to the shared
    folder each round; the driver sees only how many changed.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("before")
        )
        roots = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        jumped = lower.join(roots, "next").select("node", F.least("next", "root").alias("component"), "before")
        jumped.write.parquet(f"{folder}/{step}-next")
        jumped = spark.read.parquet(f"{folder}/{step}-next")
        if jumped.where("component != before").isEmpty():
            return jumped.select("node", "component")
        labels, step = jumped.select("node", "component"), step + 1
