"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest
from patronlens.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    drop_contaminated,
)
from tests.helpers import create_df, get_physical_plan
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    create_documents_df,
    get_sorted_ids,
    create_edge_case_documents_df,
    generate_prose,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the old market and buys {3} pears there. "
    "Then {0} meets {1} on the bridge and gives away half of the pears. "
    "How many {4} has {0} walked after going home again with {1}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "3", "twelve", "miles")
SHORT_QUESTION = "which river flows through the capital"
BENCHMARK_ITEMS = [
    (10, ORIGINAL_QUESTION),
    (10, ORIGINAL_QUESTION),
    (20, SHORT_QUESTION),
    (30, "yes or no"),
    (40, None),
    (50, ""),
]


def get_contamination_results(spark, texts, items=BENCHMARK_ITEMS):
    documents_df = create_documents_df(spark, texts)
    matches_df = find_benchmark_matches(
        documents_df, create_df(spark, items, "item_id bigint, text string")
    )
    rows = sorted(summarize_contamination(documents_df, matches_df).collect())
    assert all(row.contaminated == (row.n_items > 0) for row in rows)
    return [(row.item_id, round(row.coverage, 1), row.reparameterized) for row in rows]


@pytest.mark.parametrize("limits", [None, "nothing_broadcast"])
def test_flags_copied_and_reparameterized_items_but_not_incidental_overlap(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    reparameterized = QUESTION_TEMPLATE.format("Zoë", "Omar", "1,250.5", "8", "meters")
    names = iter(["Ann", "Ben", "Cy", "Di", "Eve"])
    no_match = (None, 0.0, False)
    cases = {
        f"{generate_prose(1)} and so {ORIGINAL_QUESTION} it went {generate_prose(2)}": (
            10,
            1.0,
            False,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", " | "): (10, 1.0, False),
        ORIGINAL_QUESTION.lower().replace(". ", "\n"): (10, 1.0, False),
        ORIGINAL_QUESTION.replace("bridge", "long stone bridge"): (10, 1.0, False),
        " ".join(ORIGINAL_QUESTION.split()[:15]): (10, 0.4, False),
        f"{VERY_LONG_TEXT} {reparameterized}": (10, 1.0, True),
        f"Tell me: {SHORT_QUESTION.capitalize()}?": (20, 1.0, False),
        re.sub("Zoë|Omar", lambda _: next(names), reparameterized): no_match,
        reparameterized.replace("Omar", "Zoë"): no_match,
        reparameterized.replace("meters", "hours", 1): no_match,
        " ".join(ORIGINAL_QUESTION.split()[:12]): no_match,
        "which river flows through the valley, yes or no": no_match,
        generate_prose(3): no_match,
    }
    assert get_contamination_results(spark, list(cases)) == list(cases.values())


def test_does_not_flag_numeric_table_with_different_values(spark):
    table, other_table = (
        " ".join(map(str, range(start, start + 20))) for start in (100, 500)
    )
    assert get_contamination_results(spark, [table, other_table], [(1, table)]) == [
        (1, 1.0, False),
        (None, 0.0, False),
    ]


def test_breaks_ties_by_lowest_item_id(spark):
    assert get_contamination_results(
        spark, [SHORT_QUESTION], [(9, SHORT_QUESTION), (8, SHORT_QUESTION.upper())]
    ) == [(8, 1.0, False)]


def test_plan_has_no_python_udfs_or_cross_joins(corpus):
    matches_df = find_benchmark_matches(corpus.documents(), corpus.benchmark())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark):
    contaminated_rows = [
        (doc_id, ORIGINAL_QUESTION, None, None, None) for doc_id in (6, 6, None)
    ]
    documents_df = create_edge_case_documents_df(
        spark, [*EDGE_CASE_ROWS, *contaminated_rows]
    )
    benchmark_df = create_df(
        spark, [(None, ORIGINAL_QUESTION, 1)], "item_id bigint, text string, key int"
    )
    matches_df = find_benchmark_matches(documents_df, benchmark_df)

    rows = summarize_contamination(documents_df, matches_df).collect()
    assert get_sorted_ids(row for row in rows if row.contaminated) == [None, 6, 6]
    assert get_sorted_ids(
        row for row in rows if not row.contaminated
    ) == get_sorted_ids(EDGE_CASE_ROWS)
    clean_df = drop_contaminated(documents_df, matches_df)
    assert clean_df.dtypes == documents_df.dtypes and get_sorted_ids(
        clean_df.collect()
    ) == get_sorted_ids(EDGE_CASE_ROWS)


def test_handles_empty_corpus_or_benchmark(spark):
    assert get_contamination_results(spark, []) == []
    assert get_contamination_results(spark, [ORIGINAL_QUESTION], []) == [
        (None, 0.0, False)
    ]
