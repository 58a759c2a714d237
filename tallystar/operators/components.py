"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, the edge count never grows, and a node's
neighbours are only aggregated to their minimum, never collected into a list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import join_summary
from tallystar.sources.scratch import checkpointed


def build_group_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge from each member to its group's minimum node, avoiding all-pairs edges."""
    bounds = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_highest")
    )
    multi_node_groups = bounds.where(F.col("low") < F.col("_highest"))
    return join_summary(members, multi_node_groups, group_cols).select(
        F.col(node_col).alias("high"), "low"
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum node id in each row's connected component."""
    roots = _find_component_roots(edges).toDF(node_col, output_col)
    return df.join(roots, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return one (high, low) edge from each non-root node to its component's minimum node."""
    edge_cols = edges.columns
    edges = edges.select(
        F.greatest(*edge_cols).alias("high"), F.least(*edge_cols).alias("low")
    )
    edges = checkpointed(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    lowest = _lowest_neighbour(edges).toDF("low", "lowest")
    joined = join_summary(edges, lowest, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_summary(edges, _lowest_neighbour(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    nodes = endpoints.groupBy("node").agg(is_unconverged.alias("is_unsettled"))
    return nodes.where("is_unsettled").isEmpty()
