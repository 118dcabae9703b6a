"""Connected components, for turning pairwise links into clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from starhouse.operators.joins import null_safe_join, union_by_name
from starhouse.session import materialize


def with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``node`` id in each node's connected component.

    ``links`` has two columns of node ids. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., 2014). The iteration count is logarithmic in path length, the edge count never
    grows, and a node's neighbours are only ever aggregated to their minimum.
    """
    endpoints = links.columns
    edges = links.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    while True:
        edges = materialize(edges.filter(col("node") != col("parent")).distinct())
        if _has_converged(edges):
            break
        edges = _small_star(_large_star(edges))
    return nodes.join(edges, "node", "left").select(
        *nodes.columns, coalesce("parent", "node").alias("component")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return null_safe_join(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return null_safe_join(edges, _min_parents(edges), ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = union_by_name([edges, edges.select(col("parent").alias("node"))])
    is_unconverged = (count("parent") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
