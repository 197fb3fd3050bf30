"""Connected components of a graph stored as an edge list.

This is the alternating large-star and small-star method of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Path lengths halve on every iteration. Neighbourhoods are
aggregated with `min` and joined back rather than collected, so node degree is not limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from marketpanel.operators.joins import look_up
from marketpanel.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = edges.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return members.unionByName(roots)


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    """Add each row's component id as `name`; an isolated node is its own component."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias(name)
    )
    return df.join(labels, node_col, "left").withColumn(name, coalesce(name, node_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return nodes.where(col("points") & (col("n") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = look_up(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = look_up(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
