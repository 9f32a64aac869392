"""Connected components of a link table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def _with_minimum(links: DataFrame) -> DataFrame:
    """Add to each link (u, v) the smallest of u and all its v as ``m``.

    A grouped minimum joined back combines within tasks first, and the join
    can be split when one node has a large share of the links.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(lowest, "u").withColumn("m", F.least("u", "m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest one around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_minimum(both)
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node's smaller neighbours, and itself, to the smallest."""
    return (
        _with_minimum(links)
        .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        .where("u > v")
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str, max_rounds: int = 60) -> DataFrame:
    """One row (node, component) per linked node; component is its group's smallest node.

    ``left`` and ``right`` name two columns of one ordered type. Links to
    NULL or to the node itself say nothing and are left out. Each round ends
    in a reliable checkpoint; the number of rounds grows with the logarithm
    of the longest chain. Raises ``RuntimeError`` after ``max_rounds``.
    """
    state = checkpointed(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    seen = None
    for _ in range(max_rounds):
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = mark
        state = checkpointed(_small_star(_large_star(state)))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
