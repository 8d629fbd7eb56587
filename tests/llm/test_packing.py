"""Tests for tokenization and best-two-fit sequence packing."""

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit
from patronlens.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from tests.helpers import create_df


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    placements = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    for _, sequence_placements in groupby(
        placements, lambda placement: placement.sequence_id
    ):
        sequence_length = 0
        for placement in sequence_placements:
            assert placement.offset == sequence_length
            sequence_length += placement.length
        assert sequence_length <= capacity
    return len({placement.sequence_id for placement in placements})


def test_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone would need three sequences: 5+4, 4+3+2 and 2.
    layouts = list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert layouts == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_packing_plan_is_complete_and_compact_for_large_corpus():
    rng = random.Random(2)
    counts = {length: rng.randrange(1, 10**12 // length) for length in range(1, 2049)}
    layouts = list(best_two_fit(counts, 2048))
    packed_counts = Counter()
    for pieces, repeats in layouts:
        assert sum(length * count for length, count in pieces.items()) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == counts and len(layouts) < 10_000
    min_sequences = sum(length * count for length, count in counts.items()) / 2048
    assert sum(layout.repeats for layout in layouts) < 1.001 * min_sequences


def test_packs_many_identical_rows(spark):
    pieces_df = spark.range(10_000).select(
        *(lit(3).alias(c) for c in ("doc_id", "piece", "length"))
    )
    assert validate_and_count_sequences(pack_pieces(pieces_df, 10), 10) == 3334


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_df(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 10)
