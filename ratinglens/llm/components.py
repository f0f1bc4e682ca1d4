"""Connected components of a link table, by alternating large-star and small-star steps.

Every step joins links with per-node minima that are combined before the
shuffle, so no task holds a node's neighbours as one group.  The number of
steps grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("hi", "lo").unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("hi", "least"))
    return both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    lower = links.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return lower.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that is not itself the smallest of its component.

    ``links`` has two columns of comparable ids; direction, repeats and
    self-links do not matter, links with a null end are ignored.
    """
    a, b = links.columns
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    state = _state(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
