"""Tests for shuffling rows into shards with a Feistel permutation."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from patronlens.llm.sharding import assign_shards, permute_index, write_shards
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, get_sorted_ids


def get_permuted_indices(spark, count, seed=0):
    permuted_df = spark.range(count).select(permute_index(col("id"), count, seed))
    return permuted_df.toArrow().column(0).to_numpy()


def assert_round_robin_sharding(sharded_df, shard_count):
    assignments = collect_sorted_rows(sharded_df.select("shard", "slot"))
    assert_same_rows(
        assignments,
        [(n % shard_count, n // shard_count) for n in range(len(assignments))],
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 65, 129, 5000])
def test_permutation_is_bijective(spark, count):
    assert sorted(get_permuted_indices(spark, count)) == list(range(count))


def test_permutation_is_well_mixed_and_depends_on_seed(spark):
    first = get_permuted_indices(spark, 20_000)
    second = get_permuted_indices(spark, 20_000, seed=1)
    for x, y in ((np.arange(20_000), first), (first[:-1], first[1:]), (first, second)):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03
    assert np.mean(first[:-1] % 40 == first[1:] % 40) == pytest.approx(
        1 / 40, abs=0.005
    )


def test_permuted_indices_stay_in_range_for_trillions_of_rows(spark):
    count = 2**42 + 1
    tail_df = spark.range(count - 2000, count).select(permute_index(col("id"), count))
    indices = {row[0] for row in tail_df.collect()}
    assert len(indices) == 2000 and 0 <= min(indices) and 2**41 < max(indices) < count


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    df = spark.range(1001)
    sharded_df = assign_shards(df, 7, order=["id"])
    assert_round_robin_sharding(sharded_df, 7)
    assert_same_rows(assign_shards(df.repartition(5), 7, order=["id"]), sharded_df)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90), 3, order=["id"]), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_assigns_shard_and_slot_to_every_edge_case_row(odd, no_documents):
    sharded_df = assign_shards(odd, 5, order=["doc_id"])
    assert sharded_df.columns == odd.columns and get_sorted_ids(
        sharded_df.collect()
    ) == get_sorted_ids(EDGE_CASE_ROWS)
    assert_round_robin_sharding(sharded_df, 5)
    assert assign_shards(no_documents, 5, order=["doc_id"]).isEmpty()
