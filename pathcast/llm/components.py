"""Connected components of a link table, by star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Link the neighbours of each node with the smallest node of its neighbourhood."""
    if towards_smaller:
        directed = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        directed = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")
    hubs = directed.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("hub"))
    linked = directed.join(hubs, "node")
    if towards_smaller:
        moved = linked.select(F.explode(F.array("node", "other")).alias("a"), F.col("hub").alias("b"))
    else:
        moved = linked.filter("other > node").select(F.col("other").alias("a"), F.col("hub").alias("b"))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(doc_id, component)`` for every linked document but a component's smallest, which names it.

    ``links`` has columns ``a`` and ``b``. Large-star and small-star steps
    alternate until every link points at its component's smallest document.
    Each round is checkpointed, so a lost executor costs one round at most.
    """
    edges = links.select("a", "b").filter("a != b").distinct().checkpoint()
    before = None
    while True:
        edges = _star(_star(edges, towards_smaller=False), towards_smaller=True).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before = state
