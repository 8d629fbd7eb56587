"""Running aggregates over window partitions that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def with_running_aggregates(
    df: DataFrame,
    value_cols: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add `running_<column>`: each value column aggregated per key through the current row.

    A plain window would sort all rows of a key in one task. Instead, `block` splits them into
    blocks that are sorted separately, each preceded by a seed row holding the aggregate of all
    earlier blocks. Only the seed rows, one per block, pass through a window over the whole key.

    `block` must be non-decreasing in `order`. It may be null for all rows of a key that is small
    enough not to need splitting. `combine` must be associative, like sum or max.
    """
    blocked_df = df.withColumn("_block", block)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        blocked_df.filter(col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(*(combine(name).alias(name) for name in value_cols))
        .withColumns(
            {name: combine(name).over(prior_blocks_window) for name in value_cols}
        )
        .withColumn("_is_row", lit(False))
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocked_df.withColumn("_is_row", lit(True))
        .unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(
            {
                f"running_{name}": combine(name).over(running_window)
                for name in value_cols
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )
