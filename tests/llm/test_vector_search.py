"""Tests for collision-counting nearest neighbor search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from patronlens.llm.vector_search import (
    CollisionIndex,
    Shard,
    Vectors,
    nearest_neighbors,
)
from tests.helpers import assert_same_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbors, matrix, query_ids):
    """Return recall@5, asserting that every score matches the exact cosine similarity."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        scores = {row[-2]: row[-1] for row in neighbors if row[0] == query_id}
        assert len(scores) == 5 and list(scores.values()) == pytest.approx(
            cosines[list(scores)], abs=1e-12
        )
        hits += len(scores.keys() & set(np.argsort(-cosines)[:5]))
    return hits / (5 * len(query_ids))


def test_results_are_merged_in_rank_order_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 24)) + rng.normal(size=(30, 24)).repeat(50, 0)) * 7
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    index = CollisionIndex(shard_rows=400, block_rows=30)
    neighbors = sorted(
        nearest_neighbors(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, index
        ).collect()
    )
    assert [row.rank for row in neighbors] == [1, 2, 3, 4, 5] * 75
    assert neighbors == sorted(neighbors, key=lambda row: (row.query_id, -row.score))
    assert compute_recall(neighbors, matrix, range(0, 1500, 20)) >= 0.95


def test_search_prunes_most_candidates_on_unclustered_data():
    matrix = np.random.default_rng(2).normal(size=(8000, 64))
    embeddings = pa.table(
        {"vec_id": np.arange(len(matrix)), "embedding": matrix.tolist()}
    )
    shard = Shard(Vectors.of(embeddings), CollisionIndex())
    neighbors = list(shard.search(Vectors.of(embeddings[:60]), 5))
    assert compute_recall(neighbors, matrix, range(60)) >= 0.95
    assert shard.verified < 0.2 * 60 * len(matrix)


def test_ties_among_many_identical_vectors_are_broken_by_lowest_id(spark):
    identical_df = (
        spark.range(3000).toDF("vec_id").withColumn("embedding", lit([0.1, 0.7, 0.3]))
    )
    neighbors_df = nearest_neighbors(
        identical_df.filter("vec_id = 2"),
        identical_df,
        5,
        CollisionIndex(shard_rows=500),
    )
    assert_same_rows(
        neighbors_df, [(2, rank, n, 1.0) for rank, n in enumerate([0, 1, 3, 4, 5], 1)]
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0]),
        (3, [5, 5]),
    ]
    rows += [(4, None), (5, []), (6, [0, 0]), (7, [1, None]), (8, [1, math.nan])]
    rows += [(9, [math.inf, 1]), (None, [1, 0]), (10, [1, 0, 0])]
    extra_columns = {
        name: lit("x") for name in ("score", "rank", "query_id", "shard", "asks")
    }
    vectors_df = create_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(extra_columns)
    assert_same_rows(
        nearest_neighbors(vectors_df, vectors_df, 5),
        [
            *((1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6)),
            *((2, 2, 3, -0.6), (3, 1, 2, -0.6), (3, 2, 1, -1.0)),
        ],
    )
    assert nearest_neighbors(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert nearest_neighbors(vectors_df.limit(0), vectors_df, 5).isEmpty()
