"""Connected components of a graph given as an edge table.

Every node starts with itself as label. Each round hands the smaller label across every edge, to
the neighbour and to the neighbour's current label, and then lets each node take over the label of
its label, so that long chains shrink by a constant factor per round. Labels stay in the cluster:
the driver only learns whether anything changed. Rounds are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node that has an edge.

    Edges with a null end are ignored; repeated edges, loops and either direction are fine.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    both = ends.where("a <> b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()
    both = both.unionAll(both.select(F.col("v").alias("u"), F.col("u").alias("v"))).checkpoint()
    # The first round needs no join: a node's smallest neighbour, or itself.
    labels = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("v")).select("node", F.least("node", "v").alias("root"))
    labels = labels.checkpoint()
    while True:
        near = labels.select(F.col("node").alias("u"), F.col("root").alias("ru"))
        far = labels.select(F.col("node").alias("v"), F.col("root").alias("rv"))
        across = both.join(far, "v").join(near, "u").where("rv < ru").select("u", "ru", "rv")
        offers = across.select(F.explode(F.array("u", "ru")).alias("node"), F.col("rv").alias("offer"))
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        moved = labels.join(best, "node", "left").select("node", F.least("root", "offer").alias("root"), F.col("offer").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        if not moved.where("moved").limit(1).count():
            return labels
        of_root = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = moved.select("node", "root").join(of_root, "root").select("node", F.col("next").alias("root")).checkpoint()
