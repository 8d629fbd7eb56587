"""Exact ranks, quantile bands and medians for large tables, computed from value counts."""

import sys
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
    when,
)

from patronlens.operators.running import with_running_aggregates
from patronlens.workspace import materialize

# Each block spans values within about 1.6% of each other. All 38-digit decimals then fit in
# fewer than 12,000 blocks, regardless of row count.
_BLOCKS_PER_NATURAL_LOG = 64
# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number as `output_col`. `order` should have no ties.

    Rows are sorted in parallel, and only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        output_col, lit(list(offsets))[partition_id] + col(output_col) % 2**_ROW_BITS
    )


def magnitude_block(value: Column) -> Column:
    """Return a log-scale block ID that is non-decreasing in `value` and needs no data scan."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BLOCKS_PER_NATURAL_LOG)


def compute_value_ranks(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and distinct value of `value_col`, which must be numeric and non-null.

    `ties` counts the key's rows with that value, and `below` counts those with a smaller value.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    running_df = with_running_aggregates(
        counts_df,
        ["ties"],
        keys=keys,
        order=[value_col],
        block=magnitude_block(col(value_col)),
    )
    count_below = col("running_ties") - col("ties")
    return running_df.select(*keys, value_col, "ties", count_below.alias("below"))


def with_quantile_bands(
    df: DataFrame, band_count: int, **measures: Column
) -> DataFrame:
    """Add one column per measure with each row's quantile band, from 1 to `band_count`.

    With n rows, of which w have a strictly smaller measure, the band is
    1 + floor(band_count * w / n), so ties share a band. Only each band's lower bound is collected,
    and rows are compared with those bounds to avoid a join to their ranks.
    `df` is read several times and should be materialized.
    """
    row_count = df.count()
    unpivoted_df = df.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    band = expr(f"cast(1 + {band_count} * below div {max(row_count, 1)} as int)")
    lower_bounds = (
        compute_value_ranks(unpivoted_df, "value", ["measure"])
        .groupBy("measure", band.alias("band"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def assign_band(name: str) -> Column:
        candidate_bands = (
            when(measures[name] >= bound.least, bound.band)
            for bound in lower_bounds
            if bound.measure == name
        )
        return array_max(array(lit(1), *candidate_bands))

    return df.withColumns({name: assign_band(name) for name in measures})


def compute_exact_medians(
    df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the exact `median` of each key's non-null values.

    A running total starts at minus the key's row count and increases by two per row, in value
    order. The median is where it crosses 0. For an even count, the two middle values are averaged.
    """
    count = col("count")
    running_total = col("running_gain")
    counts_df = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    offsets_df = counts_df.groupBy(*keys).agg((-F.sum(count)).alias("gain"))
    increments_df = counts_df.withColumn("gain", 2 * count).unionByName(
        offsets_df, allowMissingColumns=True
    )
    block = magnitude_block(
        coalesce(col(value_col).cast("double"), lit(-sys.float_info.max))
    )
    running_df = with_running_aggregates(
        increments_df, ["gain"], keys=keys, order=[value_col], block=block
    )
    middle_df = running_df.filter((running_total >= 0) & (running_total <= col("gain")))
    return middle_df.groupBy(*keys).agg(avg(value_col).alias("median"))


def top_per_key(
    df: DataFrame,
    count: int,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank: str,
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based row number in the column `rank`.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= count)
