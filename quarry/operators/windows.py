"""Running totals that stay distributed when one group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_cols: list[str],
    out_cols: list[str],
    block_bits: int = 16,
) -> DataFrame:
    """Add ``out_cols``: inclusive running sums of ``value_cols`` within each
    group, ordered by ``order_cols``; the first of them is a non-negative
    bigint position and the rest break its ties.

    A plain window would put a whole group into one task. Here rows are
    first cut into blocks of ``2**block_bits`` consecutive positions: block
    totals are summed with a window over blocks (one row per block), and the
    sum within a block uses a window partitioned by group and block, so no
    task holds more than one block of positions.
    """
    blk = F.shiftright(F.col(order_cols[0]), block_bits)
    blocked = df.withColumn("_blk", blk)
    totals = blocked.groupBy(*group_cols, "_blk").agg(
        *[F.sum(v).alias(f"_bt{i}") for i, v in enumerate(value_cols)]
    )
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols,
        "_blk",
        *[
            F.coalesce(F.sum(f"_bt{i}").over(before), F.lit(0)).alias(f"_boff{i}")
            for i in range(len(value_cols))
        ],
    )
    upto = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = blocked.select(
        "*", *[F.sum(v).over(upto).alias(f"_in{i}") for i, v in enumerate(value_cols)]
    )
    joined = within.join(offsets, [*group_cols, "_blk"])
    out = joined.select(
        *df.columns,
        *[
            (F.col(f"_in{i}") + F.col(f"_boff{i}")).cast("long").alias(o)
            for i, o in enumerate(out_cols)
        ],
    )
    return out
