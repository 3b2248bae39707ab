"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: node, root.

    ``links`` has columns a and b; their order and repeats do not matter. Each
    round points every node and its neighbours at the smallest of them, so the
    component's tree grows flat in a number of rounds that is logarithmic in
    its size. A round groups links by a partial minimum and joins it back; no
    node's neighbours are ever gathered. The links live in the shared folder
    between rounds.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = kept(links.where("a <> b").select(low.alias("root"), high.alias("node")).distinct(), "links")
    while True:
        # Larger neighbours go to the smallest one among a node and all its neighbours ...
        both = links.select("node", "root").unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("least").alias("root"), F.col("root").alias("node")).distinct()
        # ... then smaller neighbours do, which leaves each node one link if its tree is flat.
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        moved = smaller.where("root > least").select(F.col("least").alias("root"), F.col("root").alias("node"))
        after = kept(moved.unionByName(least.select(F.col("least").alias("root"), "node")).distinct(), "links")
        if _same(links, after):
            return after.select("node", "root")
        links = after


def _same(a: DataFrame, b: DataFrame) -> bool:
    content = [F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))]
    return a.agg(*content).first() == b.agg(*content).first()
