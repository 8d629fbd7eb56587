"""Approximate nearest neighbor search over sets, by Jaccard similarity.

Sets are sorted by MinHash signature, which tends to place similar sets together, and split into
equal-sized blocks. One matrix product per block finds each set's top matches within that block. An
ordering therefore has the same cost per set, regardless of item popularity or how many sets are
similar.

Comparisons within a block are exact and cover every pair of sets and all of their items.

The number of orderings needed depends on the data, so it is chosen adaptively: exact neighbors are
computed for a random control group, and orderings are added until that group meets the quality
target after allowing for sampling error. If it never does, the search falls back to an exact join.
"""

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    first,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from patronlens.operators.execution import repartition_for_fan_out
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import top_per_key, with_global_row_number
from patronlens.workspace import materialize

log = logging.getLogger(__name__)

_CONTROL_GROUP_SIZE = 256
_STANDARD_ERRORS = 3
_ORDERINGS_PER_PASS = 4
_SIGNATURE_LENGTH = 5
_ITEMS_PER_MATRIX = 2048
_ITEMS_PER_CHUNK = 10_000

_MATCH_SCHEMA = "owner bigint, neighbor bigint, similarity double"


def find_nearest_sets(
    members_df: DataFrame,
    neighbor_count: int,
    min_size: int = 1,
    *,
    quality: float = 0.86,
    most_passes: int = 32,
    block_size: int = 512,
    gather_limit: int = 4096,
) -> DataFrame:
    """Return up to `neighbor_count` neighbors per `owner`, with `rank` and exact `similarity`.

    `members_df` must have two columns, a numeric set owner and an item, and no duplicates. Sets
    with fewer than `min_size` items are excluded. `quality` is the approximate minimum ratio of the
    total similarity found to that of the exact nearest neighbors. If it is not reached within
    `most_passes` passes, the search falls back to an exact self-join on items, whose cost is
    quadratic in item frequency.

    Sets with more than `gather_limit` items are never collected into a single row. They are
    compared with the rest of their block by a join instead. The limit does not affect the result.
    """
    if not 0 <= quality < 1:
        raise ValueError("quality must be at least 0 and below 1.")
    members_df = materialize(members_df.toDF("owner", "item"))
    set_sizes = members_df.groupBy("owner").agg(count("*").alias("size"))
    set_sizes = Lookup.of(set_sizes.filter(col("size") >= min_size))
    members_df = set_sizes.join_onto(members_df, ["owner"])
    has_large_sets = not set_sizes.rows.filter(col("size") > gather_limit).isEmpty()

    control_group = set_sizes.rows.orderBy(xxhash64("owner")).take(_CONTROL_GROUP_SIZE)
    is_control = col("owner").isin([row.owner for row in control_group])
    exact_totals = _collect_similarity_totals(
        _select_top_neighbors(
            _compute_exact_similarities(members_df, is_control), neighbor_count
        )
    )

    neighbors_df = None
    for seed in range(most_passes):
        matches_df = (
            _assign_blocks(
                _compute_signatures(members_df, gather_limit, seed), block_size
            )
            .groupBy("ordering", "block")
            .applyInArrow(_make_block_matcher(neighbor_count), _MATCH_SCHEMA)
        )
        if has_large_sets:
            matches_df = _fill_large_set_similarities(matches_df, members_df)
        if neighbors_df is not None:
            matches_df = matches_df.unionByName(neighbors_df.drop("rank"))
        neighbors_df = materialize(
            _select_top_neighbors(
                matches_df.repartition("owner").distinct(), neighbor_count
            )
        )
        approx_totals = _collect_similarity_totals(neighbors_df.filter(is_control))
        margins = [
            approx_totals.get(owner, 0) - quality * total
            for owner, total in exact_totals.items()
        ]
        if _is_confidently_nonnegative(
            margins, len(control_group) / max(set_sizes.row_count, 1)
        ):
            return neighbors_df
    log.warning(
        "%d passes did not reach the quality %.2f; joining exactly.",
        most_passes,
        quality,
    )
    return materialize(
        _select_top_neighbors(
            _compute_exact_similarities(members_df, lit(True)), neighbor_count
        )
    )


def _is_confidently_nonnegative(sample: list[float], sampling_fraction: float) -> bool:
    """Return whether the population mean is nonnegative after allowing for sampling error."""
    if not sample:
        return True
    standard_error = np.std(sample) * np.sqrt((1 - sampling_fraction) / len(sample))
    return np.mean(sample) >= _STANDARD_ERRORS * standard_error


def _compute_signatures(
    members_df: DataFrame, gather_limit: int, seed: int
) -> DataFrame:
    """Compute a MinHash signature per set and ordering, and collect `items` except for large sets."""
    is_within_limit = col("size") <= gather_limit

    def build_signature(ordering: int) -> Column:
        hashes = (
            F.hash(lit(ordering), lit(i), "hash") for i in range(_SIGNATURE_LENGTH)
        )
        return struct(*map(F.min, hashes))

    return materialize(
        members_df.withColumn("hash", xxhash64(lit(seed), "item"))
        .groupBy("owner", "size")
        .agg(
            collect_list(when(is_within_limit, col("item"))).alias("items"),
            array(*map(build_signature, range(_ORDERINGS_PER_PASS))).alias(
                "signatures"
            ),
        )
    )


def _assign_blocks(sets_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each set once per `ordering` and assign its `block` in that ordering."""
    signatures_df = sets_df.select(
        "owner", posexplode("signatures").alias("ordering", "signature")
    )
    assignments_df = with_global_row_number(
        signatures_df, ["ordering", "signature", "owner"], "position"
    ).select("owner", "ordering", ceil(col("position") / block_size).alias("block"))
    replicated_df = assignments_df.join(
        sets_df.drop("signatures").hint("shuffle_merge"), "owner"
    )
    return repartition_for_fan_out(replicated_df, "ordering", "block")


def _make_block_matcher(neighbor_count: int) -> Callable[[pa.Table], pa.Table]:
    # A closure is serialized with the task, so executors do not need this package installed.
    def find_top_matches(block: pa.Table) -> pa.Table:
        block = block.sort_by("owner")
        owners, sizes = (block[name].to_numpy() for name in ("owner", "size"))
        items = block["items"].combine_chunks()
        row_idx = items.value_parent_indices().to_numpy()
        item_codes = items.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(item_codes)[item_codes] > 1
        row_idx = row_idx[is_shared]
        col_idx = np.unique(item_codes[is_shared], return_inverse=True)[1]

        intersection_sizes = np.zeros((len(owners), len(owners)))
        matrix_ids, col_idx = np.divmod(col_idx, _ITEMS_PER_MATRIX)
        for matrix_id in np.unique(matrix_ids):
            in_matrix = matrix_ids == matrix_id
            incidence_matrix = np.zeros(
                (len(owners), col_idx[in_matrix].max() + 1), np.float32
            )
            incidence_matrix[row_idx[in_matrix], col_idx[in_matrix]] = 1
            intersection_sizes += incidence_matrix @ incidence_matrix.T
        np.fill_diagonal(intersection_sizes, 0)
        similarity = intersection_sizes / (
            np.add.outer(sizes, sizes) - intersection_sizes
        )

        remaining = similarity.copy()
        for _ in range(neighbor_count):
            remaining[np.arange(len(owners)), remaining.argmax(axis=1)] = 0
        is_large = items.value_lengths().to_numpy() < sizes
        is_deferred = np.triu(np.logical_or.outer(is_large, is_large), 1)
        owner_idx, neighbor_idx = np.nonzero((remaining != similarity) | is_deferred)
        return pa.table(
            {
                "owner": owners[owner_idx].astype(np.int64),
                "neighbor": owners[neighbor_idx].astype(np.int64),
                "similarity": pa.array(
                    similarity[owner_idx, neighbor_idx],
                    mask=is_deferred[owner_idx, neighbor_idx],
                ),
            }
        )

    return find_top_matches


def _fill_large_set_similarities(
    matches_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Fill in the similarities that block matching left null for pairs involving a large set.

    The smaller set's items are looked up in the larger set, which avoids replicating a large set
    for every candidate pair.
    """
    matches_df = materialize(matches_df)
    sizes_df = members_df.select("owner", "size").distinct()
    owner_key = struct("size", "owner")
    neighbor_key = struct("neighbor_size", "neighbor")
    pairs_df = (
        matches_df.filter(col("similarity").isNull())
        .join(sizes_df, "owner")
        .join(_rename_as_neighbors(sizes_df), "neighbor")
        .select(
            when(owner_key < neighbor_key, col("owner"))
            .otherwise(col("neighbor"))
            .alias("owner"),
            when(owner_key < neighbor_key, col("neighbor"))
            .otherwise(col("owner"))
            .alias("neighbor"),
        )
        .distinct()
    )
    item_lookup = Lookup.of(Lookup.of(pairs_df).join_onto(members_df, ["owner"]))
    computed_df = _compute_jaccard(
        item_lookup.join_onto(_rename_as_neighbors(members_df), ["neighbor", "item"])
    )
    directions = (
        struct(col(owner).alias("owner"), col(neighbor).alias("neighbor"))
        for owner, neighbor in (("owner", "neighbor"), ("neighbor", "owner"))
    )
    existing_df = matches_df.filter(col("similarity").isNotNull())
    return existing_df.unionByName(
        computed_df.select(inline(array(*directions)), "similarity")
    )


def _compute_exact_similarities(
    members_df: DataFrame, is_query_set: Column
) -> DataFrame:
    """Compute the Jaccard similarity between each query set and every set that overlaps it."""
    # Only large sets are salted, so nearly every count completes within a single task.
    salt = pmod(F.hash("item"), ceil(col("neighbor_size") / _ITEMS_PER_CHUNK))
    candidates_df = repartition_for_fan_out(
        _rename_as_neighbors(members_df), "neighbor", salt
    )
    overlaps_df = Lookup.of(members_df.filter(is_query_set)).join_onto(
        candidates_df, ["item"]
    )
    return _compute_jaccard(overlaps_df.filter(col("owner") != col("neighbor")))


def _rename_as_neighbors(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"owner": "neighbor", "size": "neighbor_size"})


def _compute_jaccard(shared_items_df: DataFrame) -> DataFrame:
    intersection_size = count("*")
    union_size = first(col("size") + col("neighbor_size")) - intersection_size
    return shared_items_df.groupBy("owner", "neighbor").agg(
        (intersection_size / union_size).alias("similarity")
    )


def _select_top_neighbors(similarities_df: DataFrame, neighbor_count: int) -> DataFrame:
    order = [desc("similarity"), "neighbor"]
    return top_per_key(
        similarities_df, neighbor_count, keys=["owner"], order=order, rank="rank"
    )


def _collect_similarity_totals(neighbors_df: DataFrame) -> dict[int, float]:
    return dict(neighbors_df.groupBy("owner").agg(F.sum("similarity")).collect())
