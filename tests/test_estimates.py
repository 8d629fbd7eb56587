"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from patronlens.analytics import sketches
from patronlens.plans import estimates
from patronlens.plans.sql_parts import (
    EVENTS_CTE,
    LINES_CTE,
    REVIEWS_CTE,
    STOP_WORDS_SUBQUERY,
)
from patronlens.sources.dataset import Dataset
from tests import made_up_shop
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more customers, amounts and words than the sketches can hold exactly."""
    rng = random.Random(1)

    def random_timestamp():
        return datetime(2021, 1, 1) + timedelta(minutes=rng.randrange(40 * 1440))

    def random_text():
        return " ".join(f"w{int(200_000 ** rng.random())}" for _ in range(8))

    tables = {
        "user_purchase": [
            made_up_shop.line(
                rng.randrange(90_000), rng.randrange(-9, 9999), time=random_timestamp()
            )
            for _ in range(90_000)
        ],
        "movie_review": [
            made_up_shop.make_review(
                cid=str(customer_id), text=random_text(), time=random_timestamp()
            )
            for customer_id in rng.choices(range(50_000, 150_000), k=60_000)
        ],
        "stop_words": [("W1",)],
    }
    return made_up_shop.write(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def several_merges(monkeypatch):
    """Force a multi-level merge: build sketches on eight partitions and merge three at a time."""
    for name in ("purchases", "reviews"):
        read = getattr(Dataset, name)
        monkeypatch.setattr(
            Dataset, name, lambda dataset, read=read: read(dataset).repartition(8)
        )
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)


def index_by_key(result, key_length=1):
    return {row[:key_length]: row[key_length:] for row in collect_sorted_rows(result)}


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {EVENTS_CTE}, active AS (SELECT DISTINCT customer_id, occurred_at::DATE AS day FROM events)
        SELECT last_day, count(DISTINCT customer_id) FILTER (day = last_day),
               count(DISTINCT customer_id) FILTER (day > last_day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day AS last_day FROM active)
        JOIN active ON day BETWEEN last_day - 29 AND last_day GROUP BY last_day"""
    assert index_by_key(estimates.approx_active_customers(spark, data_dir)) == {
        day: pytest.approx(counts, rel=0.05, abs=2)
        for day, counts in index_by_key(run_sql(exact_sql, data_dir)).items()
    }


def test_buyer_reviewer_and_overlap_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {REVIEWS_CTE}, active(customer_id, time, buys) AS (
            SELECT customer_id, invoice_date, true FROM user_purchase WHERE quantity > 0
            UNION ALL SELECT customer_id, review_time, false FROM reviews
        )
        SELECT date_trunc('month', time)::DATE, count(DISTINCT customer_id) FILTER (buys),
               count(DISTINCT customer_id) FILTER (NOT buys), count(DISTINCT customer_id)
        FROM active WHERE customer_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(run_sql(exact_sql, data_dir))
    estimated = index_by_key(estimates.approx_buyer_reviewer_overlap(spark, data_dir))

    assert estimated.keys() == expected.keys()
    for month, (buyers, reviewers, union_size) in expected.items():
        *set_sizes, overlap = estimated[month]
        assert set_sizes == pytest.approx([buyers, reviewers], rel=0.05, abs=2)
        assert overlap == pytest.approx(
            buyers + reviewers - union_size, abs=max(2, 0.05 * union_size)
        )
        assert 0 <= overlap <= min(set_sizes)


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact_sql = f"""
        WITH {LINES_CTE} SELECT country, list(amount::DOUBLE ORDER BY amount)
        FROM lines WHERE amount IS NOT NULL GROUP BY country"""
    expected = index_by_key(run_sql(exact_sql, data_dir))
    estimated = index_by_key(estimates.approx_spend_quantiles(spark, data_dir))

    assert estimated.keys() == expected.keys()
    for country, (amounts,) in expected.items():
        count, *quantiles = estimated[country]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert amount in amounts
            assert bisect_left(amounts, amount) <= (probability + 0.002) * count
            assert bisect_right(amounts, amount) >= (probability - 0.002) * count


def test_reports_all_frequent_terms_and_no_rare_terms(spark, data_dir):
    exact_sql = f"""
        WITH {REVIEWS_CTE}
        SELECT month, token, count(*), (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM (SELECT date_trunc('month', delivery_date)::DATE AS month, unnest(tokens) AS token
              FROM reviews)
        WHERE token NOT IN {STOP_WORDS_SUBQUERY} GROUP BY month, token"""
    expected = index_by_key(run_sql(exact_sql, data_dir), 2)
    estimated = index_by_key(estimates.approx_frequent_terms(spark, data_dir), 2)

    assert estimated.keys() >= {
        term for term, (n, total) in expected.items() if n >= 0.005 * total
    }
    for term, (estimate,) in estimated.items():
        count, total = expected[term]
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
