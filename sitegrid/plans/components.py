"""Connected components of an edge list by alternating large-star and small-star steps.

Each step re-points vertices at the smallest vertex they know of, so a chain shrinks
geometrically and the number of steps grows with the logarithm of its length. A step is an
aggregation with map-side combine and a join, so a vertex with very many edges is spread
over tasks. Every step is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import work_folder


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each vertex at its smallest neighbour (larger ones, or the rest)."""
    if large:
        around = edges.union(edges.select("v", "u")).toDF("u", "v")
        smallest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = around.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest)
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``vertex, component`` for every vertex that has an edge to another vertex.

    ``component`` is the smallest vertex that can be reached. The two columns hold values of
    one orderable type. Edges with a NULL end and edges from a vertex to itself are ignored.
    """
    work_folder(edges.sparkSession, "components")  # ensures a reliable checkpoint folder
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    now = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v"))).distinct().checkpoint()
    print_of = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))]
    seen = now.agg(*print_of).first()
    while True:
        now = _star(_star(now, large=True), large=False).checkpoint()
        found = now.agg(*print_of).first()
        if found == seen:
            return now.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        seen = found
