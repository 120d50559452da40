"""Running totals over groups that are too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.runtime.workspace import materialize

BLOCK_COL = "_block"


def assign_range_blocks(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into evenly sized blocks, with the partition ID in :data:`BLOCK_COL`.

    Spark samples the range boundaries, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COL, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each value column ``v``, add its inclusive cumulative sum ``running_v`` and its group total ``total_v``.

    ``order_by`` must be unique within a group. Each block is summed independently and then offset by the total of the
    preceding blocks, so the only window that spans a whole group holds one row per block.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    blocks = assign_range_blocks(df.withColumn("_group", group_key), [*by, *order_by])

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy(BLOCK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_sums = blocks.groupBy("_group", BLOCK_COL).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = block_sums.select(
        "_group",
        BLOCK_COL,
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols],
    )

    running_window = (
        Window.partitionBy("_group", BLOCK_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": F.sum(name).over(running_window)
        + F.zeroifnull(f"_before_{name}")
        for name in value_cols
    }
    cumulative = blocks.join(offsets, ["_group", BLOCK_COL]).withColumns(running_cols)
    return cumulative.select(
        *df.columns, *running_cols, *[f"total_{name}" for name in value_cols]
    )
