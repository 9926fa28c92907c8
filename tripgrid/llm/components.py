"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.work import WorkTables


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them.

    With ``large``, a node's larger neighbours move to its smallest neighbour; else
    the node itself and its smaller neighbours do.
    """
    if large:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if large:
        # links hold a > b: the larger neighbours of a node stand in column a
        moved = links.join(least, links["b"] == least["node"]).select("a", F.col("least").alias("b"))
    else:
        moved = links.join(least, links["a"] == least["node"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a smaller node that has none itself."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
    nodes = links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    return not nodes.agg(F.bool_or((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("least") == 0)))).first()[0]


def components(work: WorkTables, links: DataFrame, name: str) -> DataFrame:
    """Label every linked node with the smallest node that its links reach.

    ``links`` has the columns a and b. Large and small stars alternate until every
    component is one star around its smallest node; each step aggregates before it
    shuffles, so a node with very many links is no burden, and the number of steps grows
    with the logarithm of the longest path. Returns node and component; nodes without a
    link to another are absent.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, step = work.save(links, f"{name}-0"), 0
    while not _settled(current):
        step += 1
        current = work.save(_star(_star(current, large=True), large=False), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
