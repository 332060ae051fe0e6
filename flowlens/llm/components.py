"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member of the component of every node that has an edge.

    ``edges`` has two columns of one type, ``a`` and ``b``.  Returns ``node``
    and ``component``.  Alternates two steps until nothing changes: every node
    links its larger neighbours to the smallest one it knows, then its smaller
    neighbours.  Edges only ever move towards the smallest node, so each
    component ends as a star, after about the logarithm of its size in rounds.
    Minimums are aggregated before they travel, so a node with very many edges
    is no burden for one task.
    """
    current = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        outward = (both.join(least, "a").where("b > a")
                   .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b"))
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a")
        current = store(inward.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Stars have one edge for each outer node, and no outer node is a centre.
        ends = current.select("a", F.lit(1).alias("out")).union(current.select("b", F.lit(0)).distinct())
        if not ends.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").limit(1).count():
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
