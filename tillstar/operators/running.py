"""Running totals and row numbers over groups that are too large for one task.

A plain window sends a whole group to one task. These operators split the sort order into blocks, sum each block
independently, and then offset it by the total of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tillstar.operators.joins import join_null_safe, union_all
from tillstar.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    amounts: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``amounts``.

    ``order_by`` must be non-null and unique within a block. ``block`` must be non-decreasing in that order, e.g. the
    date of a timestamp. If omitted, the input is range-partitioned into even blocks by sampling and materialized once.
    """
    if block is None:
        blocks_df = materialize(
            df.repartitionByRange(*group_cols, order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
    else:
        blocks_df = df.withColumn("_block", block)
    block_key = [*group_cols, "_block"]

    # Prepend an offset row to each block, holding the total of all preceding blocks.
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*block_key)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *block_key,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in amounts
            )
        )
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([blocks_df.withColumns(dict(amounts)), offsets_df])
        .select(
            *df.columns,
            *(F.sum(name).over(running_window).alias(name) for name in amounts)
        )
        .filter(col(order_by).isNotNull())
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``position``, globally or per group. ``order_by`` must define a total order."""
    sort_cols = [*group_cols, *order_by]
    blocks_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    block_key = [*group_cols, "_block"]

    running_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets_df = (
        blocks_df.groupBy(*block_key)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .select(
            *block_key,
            (F.sum("_rows").over(running_window) - col("_last_serial")).alias("_shift")
        )
    )
    if not group_cols:
        # Safe to broadcast: there is only one row per shuffle partition.
        offsets_df = broadcast(offsets_df)
    position = (col("_serial") + col("_shift")).alias("position")
    return join_null_safe(blocks_df, offsets_df, block_key).select(
        *df.columns, position
    )
