"""Connected components of a link table, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import checkpointed


def _towards(links: DataFrame) -> DataFrame:
    """Point every node at the smallest node seen around it: ``node`` > ``near`` in each row."""
    both = links.union(links.select("near", "node"))
    least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    # Larger neighbours move to the least node around; each node keeps its own link to it.
    larger = links.select(F.col("near").alias("node"), F.col("node").alias("larger"))
    moved = larger.join(least, "node").select(F.col("larger").alias("node"), F.col("low").alias("near"))
    own = least.select("node", F.col("low").alias("near"))
    return moved.union(own).where("node > near").distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node to the smallest of them."""
    least = links.groupBy("node").agg(F.min("near").alias("low"))
    joined = links.join(least, "node")
    return (joined.select(F.col("near").alias("node"), F.col("low").alias("near")).where("node > near")
            .union(least.select("node", F.col("low").alias("near"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``; rows with a null or a = b link nothing.

    Alternates two steps that keep the components and shrink their depth,
    until every node points at the smallest one of its component.  Each step is
    written to the checkpoint folder, so a lost executor repeats one step only.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = checkpointed(_gather(_towards(links)))
    return links.select("node", F.col("near").alias("component")).union(links.select("near", "near").distinct())
