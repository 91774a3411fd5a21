"""Distributed connected components for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.corpus import materialize


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Orient edges from `high` to `low`, dropping self-loops and duplicates."""
    edges = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    return materialize(edges.distinct())


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, with their smallest neighbour as `parent`."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
    nodes = endpoints.groupBy("node").agg(
        F.min("below").alias("parent"), F.count("*").alias("degree")
    )
    return materialize(nodes.filter("parent IS NOT NULL AND degree > 1").drop("degree"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` in the edges (`a`, `b`) to its component's smallest id, `component_id`, omitting that root.

    Each iteration points nodes at their grandparents and moves other edges to the parents of their endpoints,
    until only stars remain; a chain takes O(log n) iterations. Nodes are reduced by partial aggregation and
    joined as materialized tables, so that adaptive query execution can split partitions skewed by high-degree nodes.
    """
    edges = _canonicalize_edges(pairs)
    while not (non_star_nodes := _find_non_star_nodes(edges)).isEmpty():
        joined = edges.join(non_star_nodes.toDF("high", "above_high"), "high", "left")
        joined = joined.join(non_star_nodes.toDF("low", "above_low"), "low", "left")
        high = F.when(
            F.col("above_high") != F.col("low"), F.col("above_high")
        ).otherwise(F.col("high"))
        edges = _canonicalize_edges(
            joined.select(high.alias("a"), F.coalesce("above_low", "low").alias("b"))
        )
    return edges.toDF("doc_id", "component_id")
