"""Deterministically shuffle rows into balanced shards using only built-in Spark functions.

Rows are numbered in a given order, and a keyed Feistel network permutes those indices. Its domain
is rounded up to a power of two, so an out-of-range index is re-encrypted until it is back in range
("cycle walking"; Black and Rogaway, 2002). A row's shard and slot are computed arithmetically from
its permuted index, so no shard is ever counted or ranked in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from patronlens.operators.ranking import with_global_row_number
from patronlens.workspace import generate_unique_name

_FEISTEL_ROUNDS = 8
# Valid row indices make up more than half of the network's domain, so the probability of exceeding
# this limit is below 2^-96. Exceeding it raises an error.
_MAX_CYCLE_WALK_STEPS = 96


def assign_shards(
    df: DataFrame, shard_count: int, *, order: Sequence[Column | str], seed: int = 0
) -> DataFrame:
    """Add or replace the 0-based columns `shard` and `slot` (gapless position within the shard).

    Shard sizes differ by at most one row. The result depends only on `order`, `seed` and the data,
    not on the input partitioning. Nulls sort first. Rows that tie in `order`, such as duplicates,
    get distinct positions, assigned among them in arbitrary order. An empty input produces an
    empty result.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    index_col = generate_unique_name("number")
    partition_id_col = generate_unique_name("origin")
    # Break ties by source partition id so that the sort can split a large group of equal rows.
    numbered_df = with_global_row_number(
        df.withColumn(partition_id_col, spark_partition_id()),
        [*order, partition_id_col],
        index_col,
    )
    permuted_df = numbered_df.withColumn(
        index_col, permute_index(col(index_col) - 1, numbered_df.count(), seed)
    )
    return permuted_df.withColumns(
        {
            "shard": (col(index_col) % shard_count).cast("int"),
            "slot": expr(f"{index_col} div {shard_count}"),
        }
    ).drop(index_col, partition_id_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as `shard=<n>/` Parquet partitions.

    A large shard is split across several tasks. Reading its files in filename order yields its
    rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def permute_index(index: Column, count: int, seed: int = 0) -> Column:
    """Map `index` through the permutation of 0 to `count` - 1 determined by `seed`."""
    bits = max((count - 1).bit_length(), 2)
    return aggregate(
        array_repeat(lit(0), _MAX_CYCLE_WALK_STEPS),
        _feistel_encrypt(index.cast("bigint"), bits, seed),
        lambda value, _: when(value < count, value).otherwise(
            _feistel_encrypt(value, bits, seed)
        ),
        lambda value: when(value < count, value).otherwise(
            raise_error("The cycle walk did not end; choose another seed.")
        ),
    )


def _feistel_encrypt(value: Column, bits: int, seed: int) -> Column:
    """Apply the Feistel network once. If `bits` is odd, the halves differ in width by one bit."""
    low_bits = bits // 2
    high_bits = bits - low_bits

    def apply_round(state: Column, round_number: Column) -> Column:
        low = state.bitwiseAND(2**low_bits - 1)
        high = shiftright(state, low_bits)
        round_hash = xxhash64(lit(seed), round_number, low).bitwiseAND(2**high_bits - 1)
        return shiftleft(low, high_bits).bitwiseOR(high.bitwiseXOR(round_hash))

    return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, apply_round)
