"""Connected components of links between ids, as joins and aggregations.

Each step hooks the neighbours of every id to the smallest id among them: first the
larger neighbours, then the smaller ones.  This is union-find with path halving done
for all ids at once, and it ends with one star around the smallest id of each group.
The links never leave the executors, and a hot centre's rows can be split between
tasks, as they meet others only in joins and in pre-aggregated minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.text import stored


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): each id of ``links`` with the smallest id that it reaches.

    Repeated links and links of an id with itself do no harm.  Links with a null end are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(edges.where(links[a].isNotNull() & links[b].isNotNull() & (F.col("u") != F.col("v"))).distinct(), "links")
    seen = _mark(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(low).distinct(), "links")
        now = _mark(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v"), F.col("v")).distinct())
