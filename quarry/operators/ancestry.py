"""Lowest common ancestors of pairs of nodes, by a table of jumps of 1, 2, 4, ... steps towards the root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.hierarchy import _steps, _union, _written, gather


def jump_table(linked: DataFrame, depths: DataFrame) -> list[DataFrame]:
    """For each power of two up to the greatest depth: (node, up), without the nodes that are less deep than that.

    ``depths`` lists the nodes that reach a root; others have no jumps.
    """
    deepest = depths.agg(F.max("depth")).first()[0] or 0
    step = linked.where("parent_id is not null").join(depths, "id", "left_semi")
    jumps = [_written(step.select(F.col("id").alias("node"), F.col("parent_id").alias("up")))]
    for _ in range(deepest.bit_length() - 1):
        upper = jumps[-1].select(F.col("node").alias("up"), F.col("up").alias("further"))
        jumps.append(_written(jumps[-1].join(upper, "up").select("node", F.col("further").alias("up"))))
    return jumps


def _jump(pairs: DataFrame, jumps: DataFrame, side: str) -> DataFrame:
    """Add where ``side`` gets by one jump, as ``up_`` and its name."""
    return pairs.join(jumps.select(F.col("node").alias(side), F.col("up").alias(f"up_{side}")), side)


def _first_level(most: int) -> Column:
    """The greatest jump, up to number ``most``, that a pair at ``depth`` can try; -1 if it is done."""
    greatest = F.length(F.bin("depth")) - 1
    return F.when((F.col("a") == F.col("b")) | (F.col("depth") == 0), -1).otherwise(F.least(greatest, F.lit(most)))


def common_ancestors(linked: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lowest node above or at both nodes of each pair: (id, other_id, common_id, distance).

    ``pairs`` has ``id`` and ``other_id``; repeated pairs are answered each time. ``distance`` counts the
    steps from both nodes to the common one. Both are NULL for nodes in different trees, on
    or under a cycle, or unknown.

    The deeper node is lifted to the other's depth. Then both jump as far as they stay apart,
    which leaves them just below the common node. A pair only takes part in the jumps that its own depth allows, so a
    few deep chains cost the other pairs nothing.
    """
    depths = gather(linked, above={"depth": _steps()})
    jumps = jump_table(linked, depths)
    asked = pairs.select("id", "other_id")
    for column, depth in (("id", "depth_a"), ("other_id", "depth_b")):
        asked = asked.join(depths.select(F.col("id").alias(column), F.col("depth").alias(depth)), column, "left")
    asked = _written(asked.withColumn("pair", F.monotonically_increasing_id()))
    swapped = F.col("depth_a") < F.col("depth_b")
    known = asked.where("depth_a is not null and depth_b is not null").select(
        "pair",
        F.when(swapped, F.col("other_id")).otherwise(F.col("id")).alias("a"),
        F.when(swapped, F.col("id")).otherwise(F.col("other_id")).alias("b"),
        F.least("depth_a", "depth_b").alias("depth"),
        F.abs(F.col("depth_a") - F.col("depth_b")).alias("gap"),
    )
    # Each row says which jump is its next, and the jump writes a new row for it.
    rows = [known]
    for bit, jump in reversed(list(enumerate(jumps))):
        here = _union(rows).where((F.col("gap") >= 1 << bit) & (F.col("gap") < 2 << bit))
        rows.append(_written(_jump(here, jump, "a").select("pair", F.col("up_a").alias("a"), "b", "depth", (F.col("gap") - (1 << bit)).alias("gap"))))
    rows = [_union(rows).where("gap = 0").drop("gap").withColumn("level", _first_level(len(jumps)))]
    for level, jump in reversed(list(enumerate(jumps))):
        here = _jump(_jump(_union(rows).where(F.col("level") == level), jump, "a"), jump, "b")
        apart = F.col("up_a") != F.col("up_b")
        moved = here.select(
            "pair",
            F.when(apart, F.col("up_a")).otherwise(F.col("a")).alias("a"),
            F.when(apart, F.col("up_b")).otherwise(F.col("b")).alias("b"),
            (F.col("depth") - F.when(apart, 1 << level).otherwise(0)).alias("depth"),
        )
        rows.append(_written(moved.withColumn("level", _first_level(level - 1))))
    done = _union(rows).where("level = -1")
    met = done.where("a = b").select("pair", F.col("a").alias("common_id"), "depth")
    # Different nodes below a root that can't jump any further have one parent; different roots have none.
    below = _jump(done.where("a != b and depth > 0"), jumps[0], "a")
    found = met.unionByName(below.select("pair", F.col("up_a").alias("common_id"), (F.col("depth") - 1).alias("depth")))
    distance = F.col("depth_a") + F.col("depth_b") - 2 * F.col("depth")
    return asked.join(found, "pair", "left").select("id", "other_id", "common_id", distance.cast("int").alias("distance"))
