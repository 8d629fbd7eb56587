"""Pack document pieces into training sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the best-fitting pair of unpacked pieces, if that leaves less unused capacity.

Pieces of equal length are interchangeable, so the packing plan is built from a length histogram,
and each layout is repeated while enough pieces remain. The plan size therefore depends on the
capacity rather than the corpus size, and pieces are packed globally regardless of partitioning. A
distributed sort then gives each piece a row number, which determines its position in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from patronlens.llm.arrays import sizes_to_offsets
from patronlens.operators.ranking import with_global_row_number
from patronlens.workspace import materialize, generate_unique_name


class PackingLayout(NamedTuple):
    """A layout shared by `repeats` sequences, each with `pieces[length]` pieces of each length."""

    pieces: Counter[int]
    repeats: int


def pack_pieces(
    pieces: DataFrame, capacity: int, *, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a gapless `offset` within that sequence.

    Existing columns with those names are overwritten. Every `length` must be between 1 and
    `capacity`. Pieces of equal length are sorted by `order`, nulls first, and duplicate rows each
    get their own position. Empty input returns no rows.
    """
    row_number_col = generate_unique_name("number")
    partition_col = generate_unique_name("origin")
    # Including the source partition id lets the sort split a large group of identical rows.
    pieces = materialize(pieces.withColumn(partition_col, spark_partition_id()))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}."
        )

    numbered = with_global_row_number(
        pieces, ["length", *order, partition_col], row_number_col
    )
    position = _locate_piece(
        col(row_number_col) - 1, list(best_two_fit(length_counts, capacity))
    )
    packed = numbered.withColumn(row_number_col, position)
    position_cols = {
        name: col(row_number_col)[name] for name in ("sequence_id", "offset")
    }
    return packed.withColumns(position_cols).drop(row_number_col, partition_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `token_pieces` into one row per `sequence_id`, with `ids` and `pieces`.

    `pieces` lists each piece's `offset`, `length` and `doc_id`, for building attention masks.
    """
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) within group (order by `offset`)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id"))).alias("pieces"),
    )


def best_two_fit(
    length_counts: dict[int, int], capacity: int
) -> Iterator[PackingLayout]:
    """Yield layouts that together pack `length_counts[length]` pieces of each length."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pieces = _fill_sequence(remaining.copy(), capacity)
        repeats = int(
            min(remaining[length] // count for length, count in pieces.items())
        )
        remaining[list(pieces)] -= repeats * np.array(list(pieces.values()))
        yield PackingLayout(pieces, repeats)


def _fill_sequence(available: np.ndarray, capacity: int) -> Counter[int]:
    pieces, free_space = Counter(), capacity
    while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pieces[length] = int(min(available[length], free_space // length))
        available[length] -= pieces[length]
        free_space -= length * pieces[length]

    # Skip the swap for a single-piece sequence, since that piece would just need another sequence.
    if free_space and pieces.total() > 1:
        shortest = min(pieces)
        available[shortest] += 1
        pair = _find_best_fit_pair(available, free_space + shortest)
        if sum(pair) > shortest:
            pieces = pieces - Counter([shortest]) + Counter(pair)
    return pieces


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths that best fill `free_space`, or `()` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later gaps.
    """
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    is_feasible = (longer > shorter) | (available[shorter] > 1)
    if not is_feasible.any():
        return ()
    shorter = shorter[is_feasible]
    longer = longer[is_feasible]
    best_idx = np.lexsort((shorter, shorter + longer))[-1]
    return int(shorter[best_idx]), int(longer[best_idx])


def _locate_piece(piece_index: Column, layouts: list[PackingLayout]) -> Column:
    """Map a piece's zero-based index in length order to its `sequence_id` and `offset`."""
    runs, first_sequence = [], 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            runs.append((length, first_sequence, offset, count, repeats))
            offset += length * count
        first_sequence += repeats
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    lengths, first_sequences, offsets, counts, repeats = run_table.T
    run_starts = sizes_to_offsets(counts * repeats)

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_positions(indices: pa.Array) -> pa.Array:
        indices = indices.to_numpy()
        run = np.searchsorted(run_starts, indices, side="right") - 1
        sequence, slot = np.divmod(indices - run_starts[run], counts[run])
        columns = [first_sequences[run] + sequence, offsets[run] + slot * lengths[run]]
        return pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])

    return lookup_positions(piece_index)
