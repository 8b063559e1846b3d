"""Connected components of a graph given as edges, by repeated contraction.

Each pass sends every vertex to the neighbour (or itself) of lowest priority and keeps
the edges between the images. Priorities are hashes drawn anew in each pass, so a long
chain shrinks by a constant factor a pass and the number of passes grows with the
logarithm of the graph. Neither edges nor labels visit the driver; each pass writes its
tables to the shared checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``vertex``, ``component`` (its smallest reachable vertex) for each vertex of ``edges(a, b)``.

    Loops, repeated edges and either direction of an edge are allowed; null ends are ignored.
    Vertices without an edge to another vertex have no row.
    """
    edges = edges.select("a", "b").where("a <> b")
    steps: list[DataFrame] = []
    edges = materialize(edges)
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c, k=len(steps): F.struct(F.xxhash64(F.lit(k), F.col(c)).alias("p"), F.col(c).alias("v"))
        step = materialize(both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a"))).alias("m"))
                           .select(F.col("a").alias("vertex"), F.col("m.v").alias("image")))
        steps.append(step)
        ends = edges.join(step.select(F.col("vertex").alias("a"), F.col("image").alias("x")), "a")
        ends = ends.join(step.select(F.col("vertex").alias("b"), F.col("image").alias("y")), "b")
        edges = materialize(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    labels = steps.pop()
    while steps:
        upper = labels.select(F.col("vertex").alias("image"), F.col("image").alias("top"))
        labels = steps.pop().join(upper, "image", "left").select("vertex", F.coalesce("top", "image").alias("image"))
    labels = materialize(labels)
    smallest = labels.groupBy("image").agg(F.min("vertex").alias("component"))
    return labels.join(smallest, "image").select("vertex", "component")
