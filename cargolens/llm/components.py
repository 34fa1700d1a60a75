"""Connected components of a graph of links, in rounds of joins.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself.  Each
step keeps the components and makes their depth shrink fast.  Nodes may have
any number of neighbours, as only their minimum is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    both = links.select("node", "other").unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return larger.distinct()


def _smaller_together(links: DataFrame) -> DataFrame:
    """``links`` go from each node to smaller ones."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node that isn't its component's smallest.

    ``links`` has columns ``node`` and ``other`` of one orderable type without
    nulls; rows that link a node with itself are ignored.
    """
    now = stored(links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    state = None
    while True:
        row = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("hash")).first()
        if row["n"] == 0 or (row["n"], row["hash"]) == state:
            return now.select("node", F.col("other").alias("component"))
        state = row["n"], row["hash"]
        now = stored(_smaller_together(_to_smallest(now)), "links")
