"""Count each set's similarity links exactly, without materializing the pairs.

Unlike connected components, exact counts require comparing every candidate pair. Each pair of
blocks in a group is compared in a tile of bounded size, so the cost is quadratic in the number of
distinct near-duplicates in the group. Each tile returns one count per set. A pair that appears in
several candidate groups is counted only in the group with the lowest ID.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, least

from patronlens.llm.linking import explode_block_ids, assign_blocks
from patronlens.llm.shingles import Similarity
from patronlens.operators.execution import repartition_for_fan_out

_TILE_KEYS = ("group", "low", "high")
_VALUES_PER_PRODUCT = 2048


def link_counts(
    groups: DataFrame, sets: DataFrame, similarity: Similarity, shingles_per_block: int
) -> DataFrame:
    """Return each linked `node` with `linked_copies`, the sum of its neighbors' `copies`.

    `groups` has `group`, `node` and `size`, and `sets` has each node's `shingles` and `copies`.
    """
    members = assign_blocks(groups, shingles_per_block)
    memberships = members.groupBy("node").agg(collect_list("group").alias("groups"))
    sets_with_groups = sets.select("node", "shingles", "copies").join(
        memberships, "node"
    )
    tiled = members.join(sets_with_groups, "node").withColumn(
        "partner", explode_block_ids(col("blocks"))
    )
    tiled = tiled.select(
        "group",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "block",
        "node",
        "shingles",
        "copies",
        F.filter("groups", lambda group_id: group_id < col("group")).alias(
            "lesser_groups"
        ),
    )
    tiles = repartition_for_fan_out(tiled, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    counts = tiles.applyInArrow(
        lambda rows: _count_tile_links(rows, similarity), "node bigint, count bigint"
    )
    return counts.groupBy("node").agg(F.sum("count").alias("linked_copies"))


def _count_tile_links(rows: pa.Table, similarity: Similarity) -> pa.Table:
    low, high = (
        rows.filter(pc.equal(rows["block"], rows[side])) for side in ("low", "high")
    )
    low_sizes, high_sizes = (
        pc.list_value_length(side["shingles"]).to_numpy().astype(np.int64)
        for side in (low, high)
    )
    overlaps = _intersection_sizes(low["shingles"], high["shingles"])
    adjacency = (
        similarity.is_reached(overlaps, low_sizes[:, None], high_sizes)
        & (low["node"].to_numpy()[:, None] != high["node"].to_numpy())
        & (_intersection_sizes(low["lesser_groups"], high["lesser_groups"]) == 0)
    )
    counts = [
        pa.table({"node": low["node"], "count": adjacency @ high["copies"].to_numpy()})
    ]
    if rows["low"][0] != rows["high"][0]:
        counts.append(
            pa.table(
                {"node": high["node"], "count": low["copies"].to_numpy() @ adjacency}
            )
        )
    return pa.concat_tables(counts).filter(pc.field("count") > 0)


def _intersection_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return the pairwise intersection sizes of `left_sets` (rows) and `right_sets` (columns)."""
    sides = left_sets.combine_chunks(), right_sets.combine_chunks()
    common_values = np.intersect1d(*(side.flatten().to_numpy() for side in sides))
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for start in range(0, len(common_values), _VALUES_PER_PRODUCT):
        values = pa.array(common_values[start : start + _VALUES_PER_PRODUCT])
        left_matrix, right_matrix = (
            _build_incidence_matrix(side, values) for side in sides
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _build_incidence_matrix(sets: pa.ListArray, values: pa.Array) -> np.ndarray:
    columns = pc.index_in(sets.flatten(), values).fill_null(-1).to_numpy()
    matrix = np.zeros((len(sets), len(values)), np.float32)
    matrix[
        sets.value_parent_indices().to_numpy()[columns >= 0], columns[columns >= 0]
    ] = 1
    return matrix
