"""Connected components of a large graph, by rounds of grouped joins that turn every component into a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.rows import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours (``a`` links to ``b``) point at the least of the node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame, label: str = "links") -> DataFrame:
    """For links (``a``, ``b``) between long ids, each linked node and the least node of its component, ``root``.

    Direction, repeats and self-links don't matter; a graph without links gives no
    rows. Rounds alternate between hanging a node's larger neighbours and its
    smaller ones on its least neighbour, until nothing changes; each round is
    written to the shared folder, so a lost executor repeats one round at most.
    """
    greater, less = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a != b").select(greater, less).distinct(), label)
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(
            _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), label
        )
        hung = _towards_least(links)
        moved = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(hung.select("a", F.col("m").alias("b")))
        links = stored(moved.where("a != b").distinct(), label)
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
