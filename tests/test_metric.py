"""Test the user behavior metric on a small dataset with hand-computed expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from patronlens.analytics import metric
from patronlens.analytics.activity import (
    customer_events,
    customer_totals,
    snapshot_diff,
)
from patronlens.analytics.classification import classify_reviews
from patronlens.schemas import PURCHASES_SCHEMA, REVIEWS_SCHEMA
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    session_settings,
)
from tests.made_up_shop import line, make_review

LINES = [
    line(7, 6, "2.55"),
    line(8, 3, "2"),
    line(8, -1, "2"),
    line(9, 1, None),
    line(None, 5),
]
TEXTS_BY_CID = [
    ("7", "NOT GOOD"),
    ("7", "goodness"),
    ("007", "feel-good"),
    ("7.0", "good"),
    ("9", None),
    ("10", "dull"),
    (None, "good"),
]


@pytest.fixture
def inputs(spark):
    reviews = create_df(
        spark,
        [make_review(cid=cid, text=text) for cid, text in TEXTS_BY_CID],
        REVIEWS_SCHEMA,
    )
    return create_df(spark, LINES, PURCHASES_SCHEMA), classify_reviews(reviews)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_metric_includes_every_buyer_and_raw_reviewer_id(spark, inputs, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            metric.user_behavior_metric(*inputs).drop("insert_date"),
            [
                (7, 15.3, 2, 1),
                (7, 15.3, 1, 1),
                (8, 4.0, None, None),
                (9, None, 1, 0),
                (None, 5.0, None, None),
                (None, None, 1, 1),
                (None, None, 1, 0),
                (None, None, 0, 1),
            ],
        )


def test_can_keep_ids_of_reviewers_without_purchases(inputs):
    metric_df = metric.user_behavior_metric(*inputs, keep_reviewer_ids=True).drop(
        "insert_date"
    )
    assert_same_rows(metric_df.filter("customer_id = 10"), [(10, None, 1, 0)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_float32_option_reproduces_single_precision_arithmetic(spark, inputs, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        metric_df = metric.user_behavior_metric(*inputs, float32=True).filter(
            "customer_id = 7"
        )
        assert metric_df.first().amount_spent == 15.299999237060547


def test_insert_date_defaults_to_current_timestamp(inputs):
    [(timestamp,)] = set(
        collect_sorted_rows(metric.user_behavior_metric(*inputs).select("insert_date"))
    )
    assert abs(timestamp.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_reconciliation_reports_double_counted_spend_and_uncounted_reviews(inputs):
    assert_same_rows(
        metric.metric_reconciliation(*inputs),
        [
            ("amount_spent", 24.3, 39.6, 5.0, 15.3),
            ("review_count", 7.0, 6.0, 2.0, -1.0),
            ("review_score", 4.0, 4.0, 2.0, 0.0),
        ],
    )


def test_snapshot_diff_lists_added_changed_and_removed_customers(inputs):
    events = customer_events(*inputs)
    old_snapshot = customer_totals(
        events.filter("customer_id != 10 AND NOT quantity <=> -1")
    )
    new_snapshot = customer_totals(events.filter("customer_id != 9"))
    assert_same_rows(
        snapshot_diff(old_snapshot, new_snapshot).select("customer_id", "change_type"),
        [(8, "changed"), (9, "removed"), (10, "added")],
    )
