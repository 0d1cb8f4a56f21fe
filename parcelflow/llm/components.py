"""Connected components of an edge table by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); component is its smallest node.

    Each round gives a node the least label among its neighbours, then the
    label of that label, so long chains shrink quickly. Sums before the
    shuffle keep a node with very many neighbours cheap. Every round is
    written, and the loop ends when no label changed.
    """
    both = work.save(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), f"{name}-edges"
    )
    labels = work.save(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), f"{name}-0")
    turn = 0
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        of_label = labels.select(F.col("node").alias("low"), F.col("component").alias("jump"))
        turn += 1
        new = work.save(
            lower.join(of_label, "low", "left").select("node", F.least("low", "jump").alias("component"), (F.least("low", "jump") < F.col("component")).alias("changed")),
            f"{name}-{turn}",
        )
        more = new.where("changed").limit(1).count()
        work.drop(f"{name}-{turn - 1}")
        labels = new.select("node", "component")
        if not more:
            work.drop(f"{name}-edges")
            return labels
