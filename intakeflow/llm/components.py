"""Connected components of a link table, for components of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two bigint columns (their names do not matter).  Returns
    ``node``, ``component``, one row for each node that is linked to a
    smaller one; a component's smallest node has no row.  Null ends and links
    of a node to itself are ignored; an empty table gives an empty table.

    Alternating star steps: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are.  Components shrink to stars
    in about log(n) rounds.  A round is grouping with partial sums and an
    equi-join, which adaptive execution splits at a hub; no component is ever
    gathered in one place.  Each round is stored in the shared checkpoint
    folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialise(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where((a != b)).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = (both.join(lowest, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = (larger.join(lowest, "u").where("v > low")
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = materialise(smaller.unionByName(
            lowest.select("u", F.col("low").alias("v"))).distinct())
