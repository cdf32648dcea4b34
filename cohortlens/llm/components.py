"""Connected components of a link table, by joins whose result is stored after every round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Points a node's neighbours (the larger or the smaller ones) to its smallest neighbour.

    The smallest neighbour is a plain aggregate and the join can be split, so a node that
    most links touch does not end up in one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.where("b < a")
    smallest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    pairs = near.join(smallest, "a")
    if larger_only:
        moved = pairs.where("b > a").select(F.col("low").alias("a"), "b")
    else:
        moved = pairs.select(F.col("low").alias("a"), "b").unionByName(smallest.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (``a``, ``b``).

    Links have no direction; repeats and links of a node with itself change nothing. Roots
    are among the result's nodes. Each round makes all neighbours point to the smallest,
    which takes a number of rounds that grows with the logarithm of the longest chain.
    """
    current = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    state = _state(current)
    while True:
        current = stored(_towards_smallest(_towards_smallest(current, True), False), "links")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Equal for equal link tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
