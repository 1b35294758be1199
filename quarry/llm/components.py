"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node can reach, as ``node`` and ``component``.

    ``links`` has two columns of one ordered type; direction and repeats do not
    matter. Each round gives every node, and the node it pointed at, the least
    label among the neighbours, then follows the labels one step further, so
    rounds grow with the logarithm of the longest path. Labels are written to
    the checkpoint folder after each round.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.union(both.select("other", "node")).where("node <> other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("seen")), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        near = near.join(labels, "node")
        offers = near.select("node", F.least("seen", "component").alias("offer")).union(near.select("component", "seen"))
        offers = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        further = offers.select(F.col("node").alias("offer"), F.col("offer").alias("root"))
        moved = offers.join(further, "offer", "left").select("node", F.least("offer", "root").alias("component"))
        moved = moved.checkpoint()
        changed = moved.join(labels.withColumnRenamed("component", "before"), "node").where("component <> before").limit(1).count()
        labels = moved
        if not changed:
            return labels
