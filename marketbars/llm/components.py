"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Edges with ``low``, the smallest neighbour of ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def _hang_higher(edges: DataFrame) -> DataFrame:
    """Hang every node's higher neighbours on the lowest node that it sees."""
    both = edges.union(edges.select("b", "a"))
    return _lowest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Hang every node and its lower neighbours on the lowest of them."""
    seen = _lowest(edges)
    return seen.filter("b > low").select("b", "low").union(seen.select("a", "low")).distinct().toDF("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for nodes that are not roots.

    ``edges`` has two columns of comparable ids. Each round hangs neighbours on the lowest node in
    sight until only stars are left, which takes a few rounds even for long chains. Rounds are
    written to the shared folder, so a lost executor does not bring back earlier ones.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    before = None
    while True:
        current = materialize(current, "graph_round")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, current = state, _hang_lower(_hang_higher(current))
