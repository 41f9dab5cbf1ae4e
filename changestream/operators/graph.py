"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import saved


def _least(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; written, so that Spark can split the
    rows of a node with very many links when this is joined to them."""
    return saved(links.groupBy("node").agg(F.min("root").alias("least")), "least")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``links`` (a, b) can
    reach.  Nodes without a link have no row.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    Only minima are kept per node, so a node with very many links costs no
    task more than its share."""
    tree = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if state == before or state[0] == 0:
            return tree
        before = state
        both = tree.union(tree.select("root", "node"))
        least = _least(both)
        wide = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        tree = saved(
            wide.join(_least(wide), "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .where("node <> root")
            .distinct(),
            "components",
        )
