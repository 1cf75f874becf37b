"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """For edges `a`, `b`: each node (`node`) with the least node of its component
    (`root`). Roots themselves are listed too.

    Alternates two steps until every edge points at its component's root: link a
    node's larger neighbours to its least neighbour, then its smaller ones. The
    rounds grow with the logarithm of the node count; each is written to the
    shared folder."""
    links = stored(_pointing_down(edges))
    state = _state(links)
    while True:
        links = stored(_pointing_down(_hook_smaller(_hook_larger(links))))
        now = _state(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _pointing_down(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hook_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hook_smaller(links: DataFrame) -> DataFrame:
    down = _pointing_down(links)
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))
