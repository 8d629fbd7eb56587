"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit
from patronlens.llm.heavy_light import choose_size_boundary
from patronlens.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from patronlens.llm.shingles import Similarity
from tests.helpers import assert_same_rows, create_df
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    ORDINARY_TEXT,
    VERY_LONG_TEXT,
    create_documents_df,
    get_sorted_ids,
    create_edge_case_documents_df,
    generate_prose,
    words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_shingle_sets_and_edges(rows, similarity):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
        )
        shingle_count = max(len(tokens) - similarity.words + 1, bool(tokens))
        return {
            tuple(tokens[start : start + similarity.words])
            for start in range(shingle_count)
        }

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    return shingle_sets, [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def compute_expected_components(rows, similarity=Similarity()):
    (shingle_sets, edges), labels = compute_shingle_sets_and_edges(
        rows, similarity
    ), list(range(len(rows)))
    for a, b in edges:
        labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label):
        ids = (
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        )
        return min(ids, default=None)

    return [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def compute_actual_components(documents_df, *args, **kwargs):
    groups_df = duplicate_groups(documents_df, *args, **kwargs)
    return groups_df.select("doc_id", "n_shingles", "component_id")


def assert_edge_counts_match(documents_df, rows, **kwargs):
    degrees = Counter(
        vertex
        for edge in compute_shingle_sets_and_edges(rows, Similarity())[1]
        for vertex in edge
    )
    groups_df = duplicate_groups(documents_df, count_links=True, **kwargs)
    assert_same_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        [
            (*row, degrees[index])
            for index, row in enumerate(compute_expected_components(rows))
        ],
    )


def generate_near_duplicate_texts():
    """Generate randomly edited texts of varying lengths, many near the similarity threshold."""
    rng, texts = random.Random(1), []
    boilerplate = words("boilerplate", 7)
    for size in (1, 4, 5, 7, 8, 9, 12, 16, 24, 40, 70, 150):
        variants = [words(size, size) + boilerplate * (size > 20)]
        for _ in range(24):
            variant = list(rng.choice(variants))
            position = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[position : position + rng.randrange(3)] = words(
                rng.random(), rng.randrange(3)
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (Similarity(), 0),
        (Similarity(), 12),
        (Similarity(), 10**6),
        (Similarity(2, 40), 9),
    ],
    ids=["all heavy", "mixed", "all light", "low threshold"],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, similarity, boundary
):
    texts = generate_near_duplicate_texts()
    assert_same_rows(
        compute_actual_components(
            create_documents_df(spark, texts), similarity, boundary=boundary
        ),
        compute_expected_components(list(enumerate(texts)), similarity),
    )


def test_tiling_groups_preserves_components(spark, nothing_broadcast):
    texts = generate_near_duplicate_texts()
    assert_same_rows(
        compute_actual_components(
            create_documents_df(spark, texts), block_shingles=250
        ),
        compute_expected_components(list(enumerate(texts))),
    )


def test_counts_each_edge_once_across_groups_and_tiles(spark):
    texts = generate_near_duplicate_texts()
    rows = list(enumerate(texts))
    assert_edge_counts_match(
        create_documents_df(spark, texts), rows, boundary=30, block_shingles=700
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    base_words = words("base", 9)
    texts = [
        " ".join(base_words[:7]),
        " ".join(base_words[:8]),
        " ".join(base_words[2:]),
    ]
    texts += [
        "Hello\tWORLD",
        " hello\r\n\vworld ",
        "hello\xa0world",
        "É",
        "é",
        "a a a a a a a",
    ]
    assert_same_rows(
        compute_actual_components(create_documents_df(spark, texts)),
        [
            (0, 3, 0),
            (1, 4, 0),
            (2, 3, 2),
            (3, 1, 3),
            (4, 1, 3),
            *((n, 1, n) for n in range(5, 9)),
        ],
    )


def test_large_near_duplicate_group_scales_linearly(spark):
    # Comparing every pair would mean 200 million comparisons.
    text = concat(lit(generate_prose("hot", 2) + " "), col("id").cast("string"))
    documents_df = spark.range(20_000).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    assert compute_actual_components(documents_df).groupBy(
        "component_id"
    ).count().collect() == [(0, 20_000)]


def test_size_boundary_balances_heavy_and_light_join_costs(spark):
    def compute_boundary(*prefix_specs):
        rows = [
            (size, [{"count": count}] * prefix_length)
            for size, prefix_length, count in prefix_specs
        ]
        schema = "size bigint, prefix array<struct<count bigint>>"
        return choose_size_boundary(create_df(spark, rows, schema))

    assert compute_boundary((8, 3, 2), (40, 11, 2), (400, 101, 2)) == 8
    assert compute_boundary((8, 3, 2), (40, 11, 5000), (400, 101, 2)) == 40
    assert compute_boundary((400, 101, 2)) == 0


def test_assigns_component_to_every_edge_case_row(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (0, VERY_LONG_TEXT[5000:], None, None, None),
        (None, ORDINARY_TEXT, None, None, None),
    ]
    assert_same_rows(
        compute_actual_components(create_edge_case_documents_df(spark, rows)),
        compute_expected_components(rows),
    )


def test_computes_degree_for_every_edge_case_row(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (0, VERY_LONG_TEXT[5000:], None, None, None),
        (None, ORDINARY_TEXT, None, None, None),
    ]
    assert_edge_counts_match(create_edge_case_documents_df(spark, rows), rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    near_duplicates = [
        (None, generate_prose("twin") + suffix, None, None, None)
        for suffix in ("", "", " too")
    ]
    documents_df = create_edge_case_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *near_duplicates, (None, ORDINARY_TEXT, None, None, None)],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert get_sorted_ids(deduplicated_df.collect()) == [
        None,
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        6,
        7,
    ]


def test_empty_input_returns_no_groups(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
    assert duplicate_groups(no_documents, count_links=True).isEmpty()
