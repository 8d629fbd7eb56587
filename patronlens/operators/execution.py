"""Execution hints for Spark DataFrames. None of them adds or removes rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream references do not re-evaluate them.

    Catalyst inlines a projected expression into every filter and conditional branch that uses it.
    It does not do so across a generator, so the values are passed through a single-row `inline`.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def ensure_scan_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few input splits to use the available cores.

    Intended for scans followed by heavy text processing. Large inputs are returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.isStreaming or 2 * count_input_splits(scan_df) > parallelism:
        return scan_df
    return scan_df.repartition(parallelism)


def count_input_splits(scan_df: DataFrame) -> int:
    """Return the number of input partitions, and therefore tasks, of a file scan."""
    return scan_df.rdd.getNumPartitions()


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` before a step whose output is much larger than its input.

    Adaptive query execution sizes tasks by their input and would coalesce these partitions. An
    explicit partition count prevents that.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
