"""Join large DataFrames with potentially skewed keys to lookup tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from patronlens.operators.skew import HotKeys
from patronlens.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.patronlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16

Joiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or a few rows per key.

    Uses a broadcast join if its measured size is within the broadcast limit. Otherwise it uses a
    shuffle join that salts each hot key in proportion to its row count.
    """

    rows: DataFrame
    row_count: int
    broadcastable: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and measure its row count and size."""
        lookup_df = materialize(df)
        row_count, size_bytes = lookup_df.agg(
            count("*"), F.sum(_estimate_row_bytes(lookup_df))
        ).first()
        limit_bytes = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
        )
        return cls(
            lookup_df, row_count, broadcastable=(size_bytes or 0) <= int(limit_bytes)
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a copy of this lookup with columns pruned or renamed."""
        return replace(self, rows=self.rows.select(*columns))

    def join_onto(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to the lookup. `how` must be inner, left, left_semi or left_anti.

        A salted join first counts the keys of `df`, so materialize it if it is costly to compute.
        """
        return self.joiner(df, keys, how)(self.rows)

    def joiner(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> Joiner:
        """Return a function that joins `df` to any table no larger than this lookup.

        Intended for iterative jobs where the lookup's values change but its keys and size do not.
        """
        if self.broadcastable:
            return lambda lookup_df: df.join(broadcast(lookup_df), list(keys), how)
        hot_keys = HotKeys.of(df, keys)
        # Without the hint, Spark might underestimate the lookup's size and broadcast it anyway.
        return lambda lookup_df: hot_keys.join(df, lookup_df.hint("merge"), how)


def prefilter_by_join_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` before joining it to a potentially much smaller `other_df`.

    If the join key hashes of `other_df` can be broadcast, a semi join drops unmatched rows before
    any shuffle. Otherwise `df` is returned unchanged.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    cast_keys_df = other_df.select(*keys).to(df.select(*keys).schema.toNullable())
    hash_lookup = Lookup.of(cast_keys_df.select(key_hash).distinct())
    if not hash_lookup.broadcastable:
        return df
    hashed_df = df.select("*", key_hash)
    return hash_lookup.join_onto(hashed_df, ["_key_hash"], "left_semi").drop(
        "_key_hash"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_field_sizes = (
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    )
    return sum(
        variable_field_sizes, lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    )
