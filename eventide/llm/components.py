"""Connected components of a large graph by alternating large-star and small-star.

Large-star links each node's larger neighbours to the smallest node it knows;
small-star does the same for the smaller ones. Alternating them turns every
component into a star around its smallest node. Both steps are aggregates and
joins on the edge table, so no neighbourhood is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("near"))
    least = least.select(F.col("high").alias("low"), F.least("high", "near").alias("least"))
    return edges.join(least, "low").select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    passed_on = (edges.join(least, "high").filter("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return passed_on.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node that has a link.

    Rows with a null end and links of a node to itself are passed over. The
    component's own smallest node is among the rows. An empty table gives none.
    """
    edges = links.filter(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    edges, seen = stored(edges.distinct(), "edges"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen or not mark[0]:
            break
        edges, seen = stored(_small_star(_large_star(edges)), "edges"), mark
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(
        stars.select(F.col("component").alias("node"), "component").distinct())
