"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprspark.llm.common import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` holds pairs of long ids in its first two columns, in any order and possibly
    repeated; loops and nulls are ignored.  Returns ``id, component`` for every id that is
    not the smallest of its own component.

    Each round rewires links towards the smallest neighbour, first at each id's larger
    neighbours and then at its smaller ones (Kiveris et al., SoCC 2014).  The number of
    rounds grows with the logarithm of the longest chain.  A round costs plain joins and
    minima, so a component of any size is shared among tasks.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = save(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
               .where((a != b) & a.isNotNull() & b.isNotNull()).distinct(), "links")
    before = _fingerprint(now)
    while before[0]:
        now = save(_small_star(_large_star(now)), "links")
        after = _fingerprint(now)
        if after == before:
            break
        before = after
    return now


def _fingerprint(links: DataFrame) -> tuple:
    # The decimal sum cannot overflow, whatever the number of links.
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("id").alias("x"), F.col("component").alias("y")).union(
        links.select(F.col("component").alias("x"), F.col("id").alias("y")))
    lowest = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return (both.where("y > x").join(lowest, "x")
            .select(F.col("y").alias("id"), F.col("m").alias("component")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("id").agg(F.min("component").alias("m"))
    moved = links.join(lowest, "id").where("component > m").select(F.col("component").alias("id"), "m")
    return moved.union(lowest).distinct().withColumnRenamed("m", "component")
