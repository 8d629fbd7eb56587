"""Test recommendations against a brute-force reference and check the rule join for fan-out."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from patronlens.models import recommendations
from patronlens.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_same_rows, create_df, session_settings

LINES_SCHEMA = (
    "invoice_number string, customer_id bigint, stock_code string, quantity int"
)


def create_purchase_history_df(spark, baskets):
    lines = [
        (str(n), buyer, code, 1)
        for n, (buyer, codes) in enumerate(baskets)
        for code in codes
    ]
    return create_df(spark, lines, LINES_SCHEMA)


def compute_expected_recommendations(baskets):
    basket_counts = Counter(code for _, codes in baskets for code in codes)
    pair_counts = Counter(
        pair for _, codes in baskets for pair in permutations(codes, 2)
    )
    products_by_buyer = defaultdict(set)
    for buyer, codes in baskets:
        products_by_buyer[buyer].update(codes)
    buyer_counts = Counter(
        code for codes in products_by_buyer.values() for code in codes
    )
    for buyer, codes in products_by_buyer.items():
        scores = Counter()
        for (antecedent, consequent), count in pair_counts.items():
            if (
                antecedent in codes
                and count >= 3
                and count / basket_counts[antecedent] >= 0.05
            ):
                scores[consequent] += int(count / basket_counts[antecedent] * 1e6)
        ranking = sorted(
            (-scores[c], 0 if scores[c] else -buyer_counts[c], c)
            for c in {*buyer_counts} - codes
        )
        yield from (
            (buyer, rank, code) for rank, (*_, code) in enumerate(ranking[:10], 1)
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_scores_accumulate_across_batches_and_tasks(
    spark, monkeypatch, broadcast_limit
):
    rng = random.Random(1)
    codes = [f"{letter}{n}" for letter in "Aaé" for n in range(30)]
    baskets = [(n % 60, rng.sample(codes[n % 6 * 10 :][:20], 5)) for n in range(120)]
    baskets += [(-1, codes[10:]), (99, ["rare"])]
    monkeypatch.setattr(recommendations, "_APPLIED_RULES_PER_TASK", 200)
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with session_settings(
        spark, small_batch_settings | {BROADCAST_LIMIT_SETTING: broadcast_limit}
    ):
        recommendations_df = recommendations.recommend_products(
            create_purchase_history_df(spark, baskets)
        )
        assert_same_rows(
            recommendations_df, list(compute_expected_recommendations(baskets))
        )


def test_rule_join_preserves_purchase_row_count(spark):
    history = create_purchase_history_df(
        spark, [(buyer, list("abcdefghij")) for buyer in range(3)]
    )
    rules = recommendations._mine_association_rules(history, min_confidence=0.05)
    assert rules.join_onto(history, ["stock_code"]).count() == history.count()
