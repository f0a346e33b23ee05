"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.sources.storage import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` must have two non-null columns of the same orderable type. ``store`` checkpoints each step to
    durable storage. The number of iterations grows with the logarithm of the component size. Neighbours are only
    aggregated to their minimum, never collected into a list.
    """
    endpoints = input_edges.toDF("a", "b").filter("a != b")
    edges = store(
        endpoints.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store))
    return edges


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = store(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("least")))
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(new_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points_down)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter("points_down AND degree > 1").count() == 0
