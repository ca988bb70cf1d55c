"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the root (minimum id) of its component. Roots themselves get no row.

    ``edges`` has the columns ``node`` and ``parent``, with the smaller id as the parent. Each iteration hooks a
    node's other parents to its minimum parent, then applies pointer jumping to halve long paths. Both sides of each
    join are checkpointed so that Spark can split the skewed partition of a root with many children.
    """
    while True:
        min_parents = checkpoint(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        hooked_edges = (
            edges.join(min_parents, "node")
            .filter("parent != least")
            .selectExpr("parent", "least", "true")
            .distinct()
        )
        shortcut_edges = min_parents.join(
            min_parents.toDF("least", "grandparent"), "least", "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, least) as parent",
            "grandparent is not null as moved",
        )
        updated_edges = checkpoint(shortcut_edges.union(hooked_edges))
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
