"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.workspace import Workspace, few_tasks, join_small


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it reaches:
    (node, component).

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far every round and the
    number of rounds grows with the logarithm of the longest path. An empty
    edge table gives an empty result.
    """
    count = links.count()
    edges = work.save("edges", few_tasks(links.select("a", "b").union(links.select("b", "a")).distinct(), count))
    labels = work.save("labels", few_tasks(edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")).withColumn("before", F.col("node")), count))
    while True:
        known = labels.select("node", "component")
        offered = join_small(edges, known.withColumnRenamed("node", "b"), ["b"], "inner").select(
            F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("before"))
        nearest = offered.union(known.withColumn("before", F.col("component"))).groupBy("node").agg(
            F.min("component").alias("nearest"), F.max("before").alias("before"))
        jump = known.toDF("nearest", "beyond")
        labels = work.save("labels", few_tasks(join_small(nearest, jump, ["nearest"], "inner").select(
            "node", F.least("nearest", "beyond").alias("component"), "before"), count))
        if labels.filter("component <> before").isEmpty():
            work.drop("edges")
            return labels.select("node", "component")
