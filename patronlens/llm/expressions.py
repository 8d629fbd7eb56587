"""Helpers for operators implemented entirely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_TOTALS_PER_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def running_totals(numbers: Column) -> Column:
    """Return the n + 1 prefix sums of `numbers`, starting with 0."""
    return prefix_scan(numbers, lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Reduce each prefix of `numbers`, from length 0 to n, with `combine`.

    `combine` must be associative with identity 0. Appending to an array copies it, so long arrays
    are scanned in blocks, each initialized with the combined result of the preceding blocks.
    """
    zero = lit(0).cast("bigint")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast("array<bigint>"),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_TOTALS_PER_BLOCK))
        return transform(
            starts, lambda start: F.slice(values, start, _TOTALS_PER_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        initial_values = scan(
            transform(blocks, lambda block: aggregate(block, zero, combine)), zero
        )
        block_scans = zip_with(
            blocks,
            F.slice(initial_values, 1, size(blocks)),
            lambda block, initial: F.slice(scan(block, initial), 1, _TOTALS_PER_BLOCK),
        )
        return flatten(block_scans)

    return let(let(numbers, split_into_blocks), scan_blocks)
