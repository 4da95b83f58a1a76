"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that links ``a, b`` join each linked node to.

    Every round each node takes the smallest component among its neighbours and
    then that component's own, which halves long chains.  Each round is saved, so
    a lost executor repeats one round at most.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = saved(both, "links")
    at = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    at = saved(at, "components")
    while True:
        near = both.join(at, both.b == at.node).groupBy("a").agg(F.min("component").alias("near"))
        step = at.join(near, at.node == near.a).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("before")
        )
        own = at.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        after = step.join(own, "next", "left").select("node", F.least("next", "jump").alias("component"), "before")
        after = saved(after, "components")
        at = after.select("node", "component")
        if not after.where("component <> before").take(1):
            return at
