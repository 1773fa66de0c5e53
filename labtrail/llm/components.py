"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and
    ``component`` (the least node of its component), one row per node.  Loops,
    repeated edges, either direction and null ends are allowed; a null end
    links nothing.

    Alternates the large-star and small-star steps, which hang every node on
    the least neighbour seen so far, until the edges form stars.  The number of
    rounds grows with the logarithm of the longest path.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    stars = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's least neighbour (or itself)."""
    near = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        stars.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    return (
        near.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = stars.join(least, "hi")
    return (
        joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        .where("hi <> lo")
        .unionByName(least.select("hi", F.col("m").alias("lo")))
        .distinct()
    )
