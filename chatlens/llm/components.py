"""Connected components by repeated linking and pointer jumping (after Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every link endpoint (``left``, ``right``) connected to a smaller id.

    Edges point from the larger id to the smaller, and a node's parent is its smallest neighbour. Each iteration
    shortcuts a node's parent edge to its grandparent and moves its other edges to the parent. The edge count never
    grows, iterations are logarithmic in graph size, and high-degree nodes are aggregated or joined, never collected.
    """
    edges = links.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("target"),
    )
    while True:
        parents = (
            edges.groupBy("node").agg(F.min("target").alias("parent")).hint("rebalance")
        )
        src = F.when(F.col("target") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("onward", "target")
        changed = (F.col("target") != F.col("parent")) | F.col("onward").isNotNull()
        updated_edges = workspace.store(
            edges.join(parents, "node")
            .join(parents.toDF("target", "onward"), "target", "left")
            .where(src != dst)
            .select(
                F.greatest(src, dst).alias("node"),
                F.least(src, dst).alias("target"),
                changed.alias("moved"),
            ),
            moves=F.count_if("moved"),
        )
        edges = updated_edges.rows.drop("moved")
        if not updated_edges.measures["moves"]:
            return workspace.store(edges.distinct().toDF("doc_id", "component_id")).rows
