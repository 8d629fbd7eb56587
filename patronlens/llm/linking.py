"""Verify candidate groups exactly and find connected components, without materializing all pairs.

Each task processes a tile of bounded size and returns only a spanning forest of its links. Groups
too large for one tile are split into blocks. The first pass compares just enough block pairs to
span the group, so its cost is linear in the number of near-duplicates. The second pass compares
only the sets outside their group's largest component against the whole group, so no link is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from patronlens.llm.arrays import sizes_to_offsets
from patronlens.llm.shingles import Similarity
from patronlens.operators.components import connected_components
from patronlens.operators.execution import repartition_for_fan_out
from patronlens.operators.joins import Lookup
from patronlens.workspace import materialize

# Fixed overhead added to each set's shingle count, so the number of sets per block is bounded too.
_SET_WEIGHT = 100


def find_similarity_components(
    groups: DataFrame, sets: DataFrame, similarity: Similarity, shingles_per_block: int
) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the lowest node ID in it.

    `groups` has `group`, `node` and `size`, and `sets` has each node's `shingles`.
    """
    members = assign_blocks(groups, shingles_per_block)

    # Arrange the blocks in a binary tree and compare each block with its parent.
    block, tile = col("block"), col("tile")
    tree_tiles = members.withColumn(
        "tile", explode(array(block, 2 * block + 1, 2 * block + 2))
    )
    tree_tiles = tree_tiles.filter(tile < col("blocks")).withColumn(
        "component", col("node")
    )
    components = connected_components(
        _build_spanning_forests(tree_tiles, sets, similarity)
    )
    components = components.select("node", "component")

    large_groups = members.filter(col("blocks") > 2)
    if large_groups.isEmpty():
        return components
    component_lookup = Lookup.of(components)
    large_groups = component_lookup.join_onto(large_groups, ["node"], "left")
    large_groups = large_groups.withColumn("component", coalesce("component", "node"))
    new_edges = materialize(
        _build_spanning_forests(
            _build_unmerged_tiles(large_groups, shingles_per_block), sets, similarity
        )
    )
    if new_edges.isEmpty():
        return component_lookup.rows
    return connected_components(component_lookup.rows.union(new_edges)).select(
        "node", "component"
    )


def assign_blocks(groups: DataFrame, shingles_per_block: int) -> DataFrame:
    """Hash-partition each group's sets into blocks, dropping singleton groups.

    Adds the set's `weight`, its `block` ID, and the group's number of `blocks`.
    """
    members = materialize(groups.withColumn("weight", col("size") + _SET_WEIGHT))
    num_blocks = ceil(F.sum("weight") / shingles_per_block)
    group_stats = members.groupBy("group").agg(
        count("*").alias("members"),
        least(num_blocks, ceil(count("*") / 2)).alias("blocks"),
    )
    members = Lookup.of(group_stats.filter(col("members") > 1)).join_onto(
        members, ["group"]
    )
    return materialize(members.withColumn("block", _hash_to_block(col("blocks"))))


def explode_block_ids(num_blocks: Column) -> Column:
    """Generate one row per block ID, from 0 to `num_blocks` - 1."""
    return explode(sequence(lit(0), num_blocks - 1))


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _build_unmerged_tiles(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Build tiles that pair each set outside its group's largest component with the whole group."""
    weights = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    group_stats = weights.groupBy("group").agg(
        max_by("component", "weight").alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / shingles_per_block).alias("rows"),
    )
    members = Lookup.of(group_stats.filter(col("rows") > 0)).join_onto(
        members, ["group"]
    )
    unmerged = members.filter(col("component") != col("main"))
    unmerged = unmerged.withColumns(
        {"row": _hash_to_block(col("rows")), "block": explode_block_ids(col("blocks"))}
    )
    tiled = members.withColumn("row", explode_block_ids(col("rows"))).unionByName(
        unmerged
    )
    return tiled.withColumn("tile", col("row") * col("blocks") + col("block"))


def _build_spanning_forests(
    tiled: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    assignments = tiled.select("group", "tile", "node", "component")
    with_shingles = assignments.join(sets.select("node", "shingles"), "node")
    tiles = repartition_for_fan_out(with_shingles, "group", "tile").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(
        lambda rows: _find_spanning_edges(rows, similarity), "a bigint, b bigint"
    )


def _find_spanning_edges(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Return spanning forest edges between the existing components that are linked in this tile.

    Runs a graph traversal from each unvisited set, comparing only against sets not yet visited.
    """
    rows = rows.sort_by("component")
    sets, components = rows["shingles"].combine_chunks(), rows["component"].to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    codes = sets.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    offsets, shingle_mask = sizes_to_offsets(sizes), np.zeros(len(codes), np.int32)
    unvisited, unvisited_codes = np.arange(len(sets)), codes

    def visit_components(component_ids: np.ndarray) -> list[int]:
        nonlocal unvisited, unvisited_codes
        keep_mask = ~np.isin(components[unvisited], component_ids)
        visited, unvisited_codes = (
            unvisited[~keep_mask],
            unvisited_codes[np.repeat(keep_mask, sizes[unvisited])],
        )
        unvisited = unvisited[keep_mask]
        return visited.tolist()

    def find_linked_components(member: int) -> np.ndarray:
        member_codes = codes[offsets[member] : offsets[member + 1]]
        shingle_mask[member_codes] = 1
        overlaps = np.add.reduceat(
            shingle_mask[unvisited_codes], sizes_to_offsets(sizes[unvisited])[:-1]
        )
        shingle_mask[member_codes] = 0
        is_linked = similarity.is_reached(overlaps, sizes[member], sizes[unvisited])
        return np.unique(components[unvisited[is_linked]])

    sources, targets = [], []
    while len(unvisited):
        root = components[unvisited[0]]
        stack = visit_components(root)
        while stack and len(unvisited):
            if len(neighbors := find_linked_components(stack.pop())):
                sources += [root] * len(neighbors)
                targets += neighbors.tolist()
                stack += visit_components(neighbors)
    return pa.table(
        {"a": pa.array(sources, pa.int64()), "b": pa.array(targets, pa.int64())}
    )
