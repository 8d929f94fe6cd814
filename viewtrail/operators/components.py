"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each iteration roughly halves every path length and never adds edges. A node's minimum neighbour
is computed by aggregation, so no task has to hold all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import drop_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum id in its component.

    Roots have no row of their own. ``edges`` has two id columns and is treated as undirected.
    """
    id_cols = edges.columns
    oriented = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    current = materialize(oriented.filter(col("node") != col("root")), "links")
    while not _is_star_forest(current):
        intermediate = materialize(_large_star(current), "links")
        previous = current
        current = materialize(_small_star(intermediate), "links")
        drop_materialized(previous, intermediate)
    return current


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if lower."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    rewired = lookup_join(edges, _min_neighbours(edges), "node", "inner").select(
        new_node, "lowest"
    )
    return rewired.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id appears either only as a root, or as the node of exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    node_degrees = endpoints.groupBy("id").agg(
        (F.max("is_node") * count("*")).alias("links")
    )
    return node_degrees.filter(col("links") > 1).isEmpty()
