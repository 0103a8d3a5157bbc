"""Row numbers and trailing windows over skewed groups that may be too large for one task.

The check wafer is probed repeatedly, so its history grows with the data. A plain window
partitioned by wafer would sort all of it in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, row_number, sequence, spark_partition_id

from waferline.functions.numeric import integer_divide
from waferline.sources.scratch import checkpoint

BLOCK_ROWS = 1024


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based ``ordinal`` within its group, and the ``group_size``.

    Large groups are range-partitioned. Each partition is numbered independently, then offset by
    the group's row count in the preceding partitions. Group columns must not be null.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    # Range bounds are sampled, so checkpoint to ensure both reads see the same partitions.
    checkpointed = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    group_window = Window.partitionBy(*group_cols)
    row_count = col("count")
    offsets = (
        checkpointed.groupBy(*group_cols, "_slice")
        .count()
        .select(
            *group_cols,
            "_slice",
            (F.sum(row_count).over(group_window.orderBy("_slice")) - row_count).alias(
                "_offset"
            ),
            F.sum(row_count).over(group_window).alias("group_size"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    )
    return (
        checkpointed.join(offsets, [*group_cols, "_slice"])
        .withColumn("ordinal", col("_offset") + local_row_number)
        .drop("_slice", "_offset")
    )


def add_lookback_columns(
    numbered_rows: DataFrame,
    group_cols: Sequence[str],
    max_lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``max_lookback`` rows by ``ordinal``.

    Groups are split into overlapping blocks, each with a copy of the preceding rows it needs.
    """
    ordinal = col("ordinal")
    block_size = max(block_rows, max_lookback)
    primary_block = integer_divide(ordinal, block_size)
    blocks = sequence(primary_block, integer_divide(ordinal + max_lookback, block_size))
    return (
        numbered_rows.withColumn("_block", explode(blocks))
        .withColumns(
            columns(Window.partitionBy(*group_cols, "_block").orderBy(ordinal))
        )
        .filter(col("_block") == primary_block)
        .drop("_block")
    )
