"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import lookup_join
from wickline.storage import checkpoint_to_shared_dir


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each node to its component's minimum, the ``root``.

    Roots are omitted from the output. Neighbours are aggregated with ``min``, never collected into
    lists, and the edge count never grows. Iterates until every component is a star, which takes a
    number of rounds roughly logarithmic in the length of the longest path.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")
    oriented_edges = input_edges.select(
        F.greatest(node, other), F.least(node, other)
    ).toDF("node", "other")
    edges = checkpoint_to_shared_dir(oriented_edges.filter(node != other).distinct())
    while True:
        symmetric_edges = edges.union(edges.select(other, node))
        node_stats = checkpoint_to_shared_dir(
            symmetric_edges.groupBy(node).agg(
                F.least(node, F.min(other)).alias("least"), F.count("*").alias("degree")
            )
        )
        is_unconverged = (min_neighbour < node) & (F.col("degree") > 1)
        n_nodes, n_unconverged = node_stats.agg(
            F.count("*"), F.count_if(is_unconverged)
        ).first()
        if not n_unconverged:
            return edges.withColumnRenamed("other", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_edges = lookup_join(
            edges,
            node_stats.select(node.alias("other"), min_neighbour),
            ["other"],
            n_nodes,
        )
        edges = large_star_edges.select(node, min_neighbour.alias("other"))
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbour_by_node = edges.groupBy(node).agg(F.min(other).alias("least"))
        small_star_edges = lookup_join(
            edges, min_neighbour_by_node, ["node"], n_nodes
        ).select(
            F.when(other == min_neighbour, node).otherwise(other).alias("node"),
            min_neighbour.alias("other"),
        )
        edges = checkpoint_to_shared_dir(small_star_edges.distinct())
