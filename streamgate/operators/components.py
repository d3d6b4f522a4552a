"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgate.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Group the ends of links that hang together.

    ``links`` has two columns of one orderable type.  Returns ``node,
    component`` for every node with a link to another one, where ``component``
    is the smallest node that it can reach.

    Each round links a node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, which turns any component into a star in a
    number of rounds that grows with the logarithm of its size.  A node's
    minimum is aggregated before the shuffle and then joined back, so nodes with
    very many links are split like any skewed join key.  The joins merge, so
    that no list of nodes passes through the driver, however long it is.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = both.join(smallest.hint("merge"), "node").where("to > node").select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        larger = stored(larger.where("node != to").distinct(), "links")
        smallest = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(smallest.hint("merge"), "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        own = smallest.select("node", F.col("least").alias("to"))
        edges = stored(smaller.unionByName(own).where("node != to").distinct(), "links")
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
