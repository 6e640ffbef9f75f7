"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node that isn't its component's smallest.

    ``links`` has two columns of ids; direction, repeats and links of a node
    to itself don't matter. Every pass hangs each node's neighbours on its
    smallest neighbour, first the larger ones, then the smaller ones, until
    all nodes hang on the smallest of their component. Passes grow with the
    logarithm of the longest path, links never grow in number, and each pass
    is stored, so lineage stays short.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter("u > v").distinct())
    seen = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.toDF("node", "component")
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = smaller.unionByName(least.toDF("u", "v")).distinct()
