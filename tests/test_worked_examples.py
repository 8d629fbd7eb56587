"""Test each plan against hand-computed results for ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from math import log

import pytest

from patronlens.plans import customers, incremental, quality, reviews, sales, streams
from tests import made_up_shop
from tests.helpers import assert_same_rows
from tests.made_up_shop import line, make_review


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: plan(spark, made_up_shop.write(tmp_path, tables))


def make_timestamp(month, day, hour=0, minute=0):
    return datetime(2021, month, day, hour, minute)


def make_date(month, day):
    return date(2021, month, day)


def make_line_with_country(country, *args, **kwargs):
    return (*line(*args, **kwargs)[:-1], country)


def test_profile_uses_latest_non_null_country_and_breaks_ties_lexicographically(run):
    purchases = [
        make_line_with_country("Aaa", 1, 1, "5", time=None),
        make_line_with_country(
            "b", 1, 2, "1.5", time=make_timestamp(3, 1), invoice="2"
        ),
        make_line_with_country("Z", 1, -1, "2", time=make_timestamp(3, 1), invoice="2"),
        make_line_with_country(
            None, 1, 1, None, time=make_timestamp(4, 1), invoice=None
        ),
        make_line_with_country("Undated", 2, 1, None, invoice=None),
        make_line_with_country("Nowhere", None),
    ]
    review_rows = [
        make_review(1, "001"),
        make_review(2, " 1", None),
        make_review(3, "3", "dull"),
        make_review(4, "2.0"),
    ]
    assert_same_rows(
        run(
            customers.customer_profile,
            user_purchase=purchases,
            movie_review=review_rows,
        ),
        [
            (1, 6.0, 2, make_timestamp(3, 1), make_timestamp(4, 1), "Z", 2, 1, 0.5),
            (2, None, 0, None, None, "Undated", 0, 0, None),
            (3, None, 0, None, None, None, 1, 0, 0.0),
        ],
    )


def test_rfm_scores_ties_equally_and_measures_recency_in_calendar_days(run):
    purchases = [
        line(1, 1, "10", time=make_timestamp(1, 10, 0, 1)),
        line(1, 1, "10", time=make_timestamp(1, 1), invoice="2"),
        line(2, 2, "10", time=make_timestamp(1, 9, 23, 59)),
        line(3, 1, "5", time=make_timestamp(1, 9)),
        line(4, 1, None, time=make_timestamp(1, 1), invoice=None),
        line(4, -1, "99", time=make_timestamp(5, 5)),
        line(5, 1, "99", time=None),
        line(None, 1, "99", time=make_timestamp(6, 6)),
    ]
    assert_same_rows(
        run(customers.customer_rfm, user_purchase=purchases),
        [
            (1, 0, 2, 20.0, 4, 4, 3),
            (2, 1, 1, 20.0, 2, 2, 3),
            (3, 1, 1, 5.0, 2, 2, 2),
            (4, 9, 0, 0.0, 1, 1, 1),
        ],
    )


def test_cohort_starts_at_first_sale_and_omits_inactive_months(run):
    purchases = [
        line(1, 2, time=make_timestamp(1, 31, 23, 59)),
        line(1, 3, time=make_timestamp(2, 1)),
        line(2, 4, time=make_timestamp(1, 1)),
        line(2, 1, None, time=make_timestamp(4, 30)),
        line(3, -1, time=make_timestamp(1, 5)),
        line(3, 7, time=make_timestamp(2, 5)),
        line(3, 0, time=make_timestamp(3, 5)),
    ]
    assert_same_rows(
        run(customers.cohort_retention, user_purchase=purchases),
        [
            (make_date(1, 1), 0, 2, 2, 1.0, 6.0),
            (make_date(1, 1), 1, 2, 1, 0.5, 3.0),
            (make_date(1, 1), 3, 2, 1, 0.5, None),
            (make_date(2, 1), 0, 1, 1, 1.0, 7.0),
        ],
    )


def test_median_purchase_gap_averages_middle_values_for_even_count(run):
    timestamps = [
        make_timestamp(1, 1),
        make_timestamp(1, 1, 23, 59),
        make_timestamp(1, 2),
        make_timestamp(1, 4),
        make_timestamp(1, 9),
        make_timestamp(1, 29),
    ]
    purchases = [line(1, time=timestamp) for timestamp in timestamps]
    purchases += [
        line(1, -1, time=make_timestamp(2, 2)),
        line(2, time=make_timestamp(3, 3)),
        line(2, time=None),
    ]
    assert_same_rows(
        run(customers.purchase_gaps, user_purchase=purchases),
        [
            (1, 5, make_date(1, 29), 7.0, 3.5, 20),
            (2, 1, make_date(3, 3), None, None, None),
        ],
    )


def test_rollup_distinguishes_null_values_from_subtotals(run):
    purchases = [
        make_line_with_country("A", 1, 3, "2", time=make_timestamp(1, 31, 23, 59)),
        make_line_with_country("A", 1, -1, "2", time=None),
        make_line_with_country(
            None, None, 1, None, time=make_timestamp(1, 1), invoice=None
        ),
    ]
    assert_same_rows(
        run(sales.revenue_rollup, user_purchase=purchases),
        [
            ("country_month", "A", make_date(1, 1), 1, 1, 1, 6.0, 0.0),
            ("country_month", "A", None, 1, 1, 1, -2.0, 2.0),
            ("country_month", None, make_date(1, 1), 1, 0, 0, 0.0, 0.0),
            ("country", "A", None, 2, 1, 1, 4.0, 2.0),
            ("country", None, None, 1, 0, 0, 0.0, 0.0),
            ("month", None, make_date(1, 1), 2, 1, 1, 6.0, 0.0),
            ("month", None, None, 1, 1, 1, -2.0, 2.0),
            ("total", None, None, 3, 1, 1, 4.0, 2.0),
        ],
    )


def test_product_description_ignores_nulls_and_breaks_ties_lexicographically(run):
    purchases = [line(1, 1, detail="mug"), line(None, 1, detail="Mug")] + [
        line(2, -1)
    ] * 3
    purchases += [line(1, -2, None, product="B"), line(1, product=None)]
    assert_same_rows(
        run(sales.product_summary, user_purchase=purchases),
        [("A", "Mug", 2, 3, 1.5, -1.0, 1), ("B", None, 0, 2, None, 0.0, 0)],
    )


def test_reviewer_id_audit_assigns_first_matching_status(run):
    cids = [None, "", "7.0", str(2**63), "7", "7", " 07", "8", "9", "+9"]
    assert_same_rows(
        run(
            quality.reviewer_id_audit,
            user_purchase=[line(7), line(8, -1)],
            movie_review=[make_review(cid=cid) for cid in cids],
        ),
        [
            (None, None, 1, None, "missing"),
            *((cid, None, 1, None, "invalid") for cid in ("", "7.0", str(2**63))),
            ("7", 7, 2, 2, "ambiguous"),
            (" 07", 7, 1, 2, "ambiguous"),
            ("8", 8, 1, 1, "matched"),
            *((cid, 9, 1, 2, "no_purchases") for cid in ("9", "+9")),
        ],
    )


def test_review_is_late_when_delayed_two_or_more_calendar_days(run):
    review_rows = [
        make_review(1, "", " ", time=make_timestamp(6, 1), delivered=make_date(6, 2)),
        make_review(
            1, " ", None, time=make_timestamp(5, 31, 23, 59), delivered=make_date(6, 2)
        ),
        make_review(1, None, "", time=None, delivered=make_date(6, 4)),
        make_review(2, time=make_timestamp(6, 9), delivered=make_date(6, 4)),
    ]
    assert_same_rows(
        run(quality.review_delivery_report, movie_review=review_rows),
        [
            (make_date(6, 2), 2, 1, 1, 1, 1, 1),
            (make_date(6, 3), *[0] * 6),
            (make_date(6, 4), 2, 1, 1, 0, 1, 1),
        ],
    )


def test_metric_history_version_is_valid_until_next_active_month_ends(run):
    purchases = [
        line(1, 1, None, time=make_timestamp(1, 31, 23, 59)),
        line(1, 5, time=make_timestamp(12, 1)),
        line(1, 9),
    ]
    review_rows = [
        make_review(1, "01", time=make_timestamp(1, 31), delivered=make_date(2, 1))
    ]
    assert_same_rows(
        run(
            incremental.metric_history,
            user_purchase=purchases,
            movie_review=review_rows,
        ),
        [
            (1, make_date(2, 1), make_date(3, 1), None, None, None),
            (1, make_date(3, 1), date(2022, 1, 1), None, 1, 1),
            (1, date(2022, 1, 1), None, 5.0, 1, 1),
        ],
    )


def test_phrases_overlap_but_do_not_span_stop_words_or_reviews(run):
    texts = [
        "Ha, ha ha-ha",
        "ha ha HA",
        *["fine the plot"] * 5,
        *["so dull"] * 4,
        "so",
        "dull",
    ]
    assert_same_rows(
        run(
            reviews.review_phrases,
            movie_review=[make_review(text=text) for text in texts],
            stop_words=[("The",)],
        ),
        [("ha", "ha", 5, 2, 5 * 32 / 49)],
    )


def test_top_terms_break_ties_by_token_and_count_customers_without_text(run):
    review_rows = [
        make_review(1, "1", "z z e d c b a the shared"),
        make_review(2, "2", "shared"),
    ]
    review_rows += [make_review(3, "3", None), make_review(4, "guest", "z")]
    assert_same_rows(
        run(
            reviews.customer_top_terms, movie_review=review_rows, stop_words=[("the",)]
        ),
        [
            (1, 1, "z", 2, 2 * log(4 / 2)),
            *((1, rank, token, 1, log(4 / 2)) for rank, token in enumerate("abcd", 2)),
            (2, 1, "shared", 1, log(4 / 3)),
        ],
    )


def test_gap_of_exactly_30_minutes_extends_session(run):
    after_timeout = make_timestamp(6, 2, 1, 15) + timedelta(seconds=1)
    purchases = [
        line(1, 2, time=make_timestamp(6, 1, 23, 45)),
        line(1, -1, time=make_timestamp(6, 2, 0, 45)),
    ]
    purchases += [
        line(1, 1, None, time=after_timeout),
        line(1),
        line(None, time=after_timeout),
    ]
    review_rows = [make_review(1, "01", time=make_timestamp(6, 2, 0, 15))] * 2
    assert_same_rows(
        run(
            streams.stream_customer_sessions,
            user_purchase=purchases,
            movie_review=review_rows,
        ),
        [
            (1, make_timestamp(6, 1, 23, 45), make_timestamp(6, 2, 0, 45), 2, 2, 1.0),
            (1, after_timeout, after_timeout, 1, 0, 0.0),
        ],
    )


def test_review_edits_ignore_duplicates_and_detect_cid_changed_to_null(run):
    review_rows = [
        make_review(1, delivered=make_date(6, 1)),
        make_review(1, delivered=make_date(6, 5)),
    ]
    text_by_day = {1: "good", 2: None, 9: "good"}
    review_rows += [
        make_review(2, text=text, delivered=make_date(6, day))
        for day, text in text_by_day.items()
    ]
    review_rows += [make_review(3, "1"), make_review(3, None)]
    assert_same_rows(
        run(quality.review_edits, movie_review=review_rows),
        [
            (2, 2, 3, make_date(6, 1), make_date(6, 2), True, False),
            (3, 2, 2, make_date(6, 1), make_date(6, 1), False, True),
        ],
    )


def test_duplicate_record_is_attributed_to_first_source_file(run):
    files = {
        "a": "header x y y",
        "b": "header x x z",
        "c": "header x z w w",
        "d": "header",
    }
    records = [
        (file_name, record_no, text)
        for file_name, content in files.items()
        for record_no, text in enumerate(content.split(), 1)
    ]
    records_with_ids = [
        (record_id, *record) for record_id, record in enumerate(records)
    ]
    assert_same_rows(
        run(quality.purchase_upload_overlaps, purchase_csv=records_with_ids),
        [("b", "a", 2, 3, 2 / 3), ("c", "a", 1, 4, 0.25), ("c", "b", 1, 4, 0.25)],
    )


def test_deduplicated_review_counts_only_for_latest_author(run):
    purchases = [line(1, 5)] * 2 + [line(1, 5, invoice="2")] + [line(4, 1, "0")] * 2
    review_rows = [
        make_review(1, "2", delivered=make_date(6, 1)),
        make_review(1, "3", "dull", delivered=make_date(6, 2)),
    ]
    assert_same_rows(
        run(
            quality.metric_without_repeats,
            user_purchase=purchases,
            movie_review=review_rows,
        ),
        [
            (1, "changed", 15.0, 10.0, *[None] * 4),
            (2, "removed", None, None, 1, None, 1, None),
        ],
    )
