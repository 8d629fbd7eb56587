"""Test the physical plan properties that performance at scale depends on."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, dayofyear, expr

from patronlens.analytics import timelines
from patronlens.analytics.classification import classify_reviews
from patronlens.operators import timeline
from patronlens.plans import behavior, customers, estimates, reviews, sales
from patronlens.sources.dataset import Dataset
from patronlens.streaming.event_log import EventLog
from patronlens.streaming.sessions import find_candidate_sessions, sessions_table
from tests.helpers import get_physical_plan, session_settings

CUSTOMERS, DAYS = 4_000, 100
NEW_YEAR_TIMESTAMP_SQL = "TIMESTAMP_NTZ '2021-01-01 12:00:00'"


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_keyword_flag_requires_no_shuffle(spark, sample_dir):
    plan = get_physical_plan(reviews.keyword_flag(spark, sample_dir))
    assert "Exchange" not in plan
    assert get_scanned_columns(plan) == {"review_id", "cid", "review_str"}


def test_metric_prunes_columns_and_aggregates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(behavior.behavior_outer_join(spark, sample_dir))
    assert get_scanned_columns(plan) == {
        "customer_id",
        "quantity",
        "unit_price",
        "cid",
        "review_str",
    }
    for plan_above_scan in plan.split("FileScan")[:-1]:
        assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_top_customers_applies_partial_window_group_limit_before_shuffle(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("patronlens.analytics.customers.materialize", lambda df: df)
    plan = get_physical_plan(customers.top_customers_by_country(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_active_customer_count_prunes_text_columns(spark, sample_dir):
    plan = get_physical_plan(estimates.approx_buyer_reviewer_overlap(spark, sample_dir))
    assert get_scanned_columns(plan) == {
        "customer_id",
        "quantity",
        "invoice_date",
        "cid",
        "review_time",
    }


def test_filters_are_pushed_down_to_parquet_scan(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(timeline, "materialize", lambda df: df)
    plan = get_physical_plan(sales.return_matching(spark, sample_dir))
    assert "GreaterThan(quantity,0)" in plan


def with_scan_counter(df):
    """Return a DataFrame with the same rows and a function that reports its scan count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@pytest.mark.parametrize(
    "analysis",
    [
        timelines.review_last_purchase,
        timelines.spend_around_reviews,
        lambda purchases, _: timelines.match_returns(purchases),
    ],
)
def test_temporal_joins_scan_each_source_at_most_twice(spark, sample_dir, analysis):
    dataset = Dataset(spark, sample_dir)
    purchases_df, get_purchase_scan_count = with_scan_counter(dataset.purchases())
    reviews_df, get_review_scan_count = with_scan_counter(dataset.reviews())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        result = analysis(purchases_df, classify_reviews(reviews_df))
    assert re.search(
        r"xxhash64\(customer_id.*(IN|=)", get_physical_plan(result)
    ), "no hot key is split"
    result.toArrow()
    assert 1 <= get_purchase_scan_count() <= 2 and get_review_scan_count() <= 2


def create_daily_events_df(spark):
    """Create a DataFrame with one event per customer per day."""
    return spark.range(CUSTOMERS * DAYS).select(
        (col("id") % CUSTOMERS).alias("customer_id"),
        expr(f"{NEW_YEAR_TIMESTAMP_SQL} + make_dt_interval(id div {CUSTOMERS})").alias(
            "occurred_at"
        ),
    )


def collect_with_scan_fraction(df):
    """Return the collected rows and the fraction of daily events output by the Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        rows = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = [leaves.apply(index) for index in range(leaves.size())]
    scans = (leaf for leaf in leaves if "parquet" in leaf.nodeName())
    scan_row_counts = (scan.metrics().apply("numOutputRows").value() for scan in scans)
    return rows, sum(scan_row_counts) / (CUSTOMERS * DAYS)


def create_late_and_current_events_df(spark):
    is_target_day = dayofyear("occurred_at").isin(11, DAYS)
    return create_daily_events_df(spark).filter(
        (col("customer_id") == 7) & is_target_day
    )


def test_event_log_scan_skips_unrelated_days_for_late_event(spark, tmp_path):
    log = EventLog(spark, str(tmp_path), "amount int")
    log.append(create_daily_events_df(spark).repartition(1), 0)
    nearby_events = log.around(
        create_late_and_current_events_df(spark), timedelta(hours=2)
    )
    rows, scan_fraction = collect_with_scan_fraction(nearby_events)
    assert len(rows) == 2 and 0 < scan_fraction <= 0.15


def test_session_scan_skips_unrelated_days_for_late_event(spark, tmp_path):
    def with_session_bounds(events):
        event_time = col("occurred_at")
        return events.withColumns(
            {"session_start": event_time, "session_end": event_time}
        )

    day = col("occurred_at").cast("date")
    stored_sessions = with_session_bounds(create_daily_events_df(spark)).withColumns(
        {"first_day": day, "last_day": day}
    )
    table = sessions_table(spark, str(tmp_path))
    table.upsert(stored_sessions.repartition(1), 0)
    partial_sessions = with_session_bounds(create_late_and_current_events_df(spark))
    table.upsert(stored_sessions.limit(1), 1)

    rows, scan_fraction = collect_with_scan_fraction(
        find_candidate_sessions(table.read(), partial_sessions, timedelta(hours=1))
    )
    assert min(row.session_start for row in rows) == datetime(2021, 1, 11, 12)
    assert len(rows) == 2 and 0 < scan_fraction <= 0.15
