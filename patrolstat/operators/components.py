"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); the component is its smallest id.

    Ids can be of any type that has an order, structs included. An id whose only
    edges lead to itself is left out. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest id around it, until only
    stars are left. Rounds grow with the logarithm of the longest chain; hubs are
    aggregated before any shuffle.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        links = stored(small.where("a <> b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def components_of_chains(edges: DataFrame, on: Sequence[str]) -> DataFrame:
    """(*on, id, component) for every id in ``edges`` (*on, a, b); the component is its smallest id.

    For large graphs with long chains. Ids are numbers, and edges join ids of one
    group ``on``. Each round merges every node into one of its neighbours or
    keeps it, whichever comes first in an order drawn anew for the round. That
    leaves about half of the nodes of a chain, so all rounds together shuffle a
    few times the edges, however long the chains are.
    """
    links = edges.where("a <> b").select(*on, "a", "b")
    links = stored(links.unionByName(links.select(*on, F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    around, merged = Window.partitionBy(*on, "a"), []
    while not links.isEmpty():
        turn, own = (F.xxhash64(F.col(c), F.lit(len(merged))) for c in ("b", "a"))
        first = links.withColumn("next", F.min_by("b", turn).over(around)).withColumn("turn", F.min(turn).over(around))
        named = stored(first.select(*on, "a", "b", "next", F.when(F.col("turn") < own, F.col("next")).otherwise(F.col("a")).alias("into")),
                       "named_links")
        merged.append(named.where("b = next").select(*on, "a", "into"))
        ends = merged[-1].select(*on, F.col("a").alias("b"), F.col("into").alias("b_into"))
        links = stored(named.select(*on, "into", "b").distinct().join(ends, [*on, "b"]).where("into <> b_into").select(
            *on, F.col("into").alias("a"), F.col("b_into").alias("b")).distinct(), "links")
    if not merged:
        return links.select(*on, F.col("a").alias("id"), F.col("b").alias("component"))
    roots = merged.pop().withColumnRenamed("into", "root")
    while merged:
        later = roots.withColumnRenamed("a", "into")
        roots = stored(merged.pop().join(later, [*on, "into"], "left").select(*on, "a", F.coalesce("root", "into").alias("root")), "roots")
    least = roots.groupBy(*on, "root").agg(F.min("a").alias("component"))
    return roots.join(least, [*on, "root"]).select(*on, F.col("a").alias("id"), "component")
