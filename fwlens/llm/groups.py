"""Connected groups in a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.storage import settled


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``a`` - ``b``: the smallest node of its group.

    Each round, a node takes the smallest root among its neighbours, and then
    its root's root, until nothing changes. Rounds are written to the shared
    folder, so neither the plan nor what a lost executor costs grows. Links
    may be repeated; nodes are not null.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("root")
    )
    while True:
        roots = settled(roots, "roots")
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near")
        )
        stepped = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        far = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        stepped = settled(
            stepped.join(far, stepped["root"] == far["_node"]).select("node", "old", F.least("root", "_root").alias("root")),
            "roots",
        )
        if stepped.where("root < old").isEmpty():
            return stepped.select("node", "root")
        roots = stepped.select("node", "root")
