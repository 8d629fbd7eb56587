"""Detect hot keys and salt them to mitigate data skew in joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from patronlens.operators.execution import get_shuffle_partitions


@dataclass(frozen=True)
class HotKeys:
    """Key values that each have more rows than an average shuffle partition.

    There are always fewer hot keys than shuffle partitions, so they are safe to collect. They only
    affect partitioning and never change a result.
    """

    keys: Sequence[str]
    tasks_by_hash: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], count_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys in `df`. Unrelated columns are not read, and only hashes are shuffled.

        If `df` is pre-aggregated, `count_col` names its row count column.
        """
        count = F.sum(count_col) if count_col else F.count("*")
        counts_df = df.groupBy(xxhash64(*keys).alias("hash")).agg(count.alias("count"))
        rows_per_task = counts_df.agg(
            ceil(F.sum("count") / get_shuffle_partitions(df))
        ).scalar()
        tasks_df = counts_df.select(
            "hash", ceil(col("count") / rows_per_task).alias("tasks")
        )
        return cls(keys, dict(tasks_df.filter(col("tasks") > 1).collect()))

    def __bool__(self) -> bool:
        return bool(self.tasks_by_hash)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.tasks_by_hash))

    def join(self, df: DataFrame, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, salting each hot key of `df` in proportion to its row count.

        Matching rows of `other_df` are replicated once per salt value, so there should be few.
        `how` must be inner, left, left_semi or left_anti.
        """
        if not self:
            return df.join(other_df, list(self.keys), how)
        hashes = lit(list(self.tasks_by_hash)).cast("array<bigint>")
        task_counts = map_from_arrays(hashes, lit(list(self.tasks_by_hash.values())))
        salt_count = when(self.is_hot(), task_counts[xxhash64(*self.keys)]).otherwise(1)
        # Unlike a random salt, this one is stable across task retries. The partition ID
        # distinguishes duplicate rows in different partitions.
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(F.hash(spark_partition_id(), *atomic_cols), salt_count)
        replicated_df = other_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        salted_df = df.withColumn("_salt", salt)
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in `df` and join it to `other_df` using `HotKeys.join`."""
    return HotKeys.of(df, keys).join(df, other_df, how)
