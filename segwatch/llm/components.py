"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.llm.stage import store


def _hooked(directed: DataFrame) -> DataFrame:
    """``(u, v)`` with ``m``, the smallest of u and its partners."""
    lowest = directed.groupBy("u").agg(F.min("v").alias("m"))
    return directed.join(lowest.select("u", F.least("u", "m").alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every partner above u to the smallest node around u."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hooked = _hooked(both).where("v > u")
    return hooked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its partners below u to the smallest of them (edges have u > v)."""
    hooked = _hooked(edges)
    kept = hooked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return kept.unionByName(hooked.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(u, v)`` per linked node u: v is the smallest node reachable from it.

    ``edges`` has long columns u and v; loops and repeats are ignored.  The
    smallest node of a component is not listed.  Each pass is stored, and
    their number grows with the logarithm of the longest chain.
    """
    now = store(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return now
        mark = seen
        now = store(_small_star(_large_star(now)), "links")
