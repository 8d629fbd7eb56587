"""Plans that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics.activity import with_spend_as_double
from patronlens.analytics.classification import classify_reviews
from patronlens.plans.common import with_price_as_double
from patronlens.plans.sql_parts import (
    EVENT_AGGREGATES,
    EVENTS_CTE,
    LINES_CTE,
    POSITIVE_REVIEW_EXPR,
    PURCHASE_COLUMNS,
    PURCHASE_RECORDS_CTE,
    REVIEWS_CTE,
    VENDOR_REVIEWS_CTE,
)
from patronlens.sources.dataset import Dataset
from patronlens.streaming import (
    ingest,
    milestones,
    review_links,
    sessions,
    sources,
    totals,
)
from patronlens.workspace import new_folder


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.stream_purchases(
        spark, Dataset(spark, data_dir).location("user_purchase")
    )


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.stream_reviews(
        spark, Dataset(spark, data_dir).location("movie_review")
    )


def stream_classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the vendor's reviews, appending the labels file by file."""
    files = sources.stream_csv_files(
        spark, Dataset(spark, data_dir).location("review_csv")
    )
    location = new_folder(spark, "classified")
    ingest.start_review_classification(files, location).awaitTermination()
    return ingest.review_labels_table(spark, location).read()


STREAM_CLASSIFY_REVIEWS_SQL = f"""
WITH {VENDOR_REVIEWS_CTE}
SELECT file_name, delivery_date, cid, {POSITIVE_REVIEW_EXPR} AS positive_review FROM vendor_reviews
"""


def stream_purchase_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploaded purchase records as they arrive and return the valid ones."""
    records = sources.stream_csv_records(
        spark, Dataset(spark, data_dir).location("purchase_csv")
    )
    location = new_folder(spark, "purchases")
    quarantine_location = new_folder(spark, "quarantine")
    ingest.start_purchase_load(
        records, location, quarantine_location
    ).awaitTermination()
    loaded_purchases = ingest.loaded_purchases_table(spark, location).read()
    return with_price_as_double(loaded_purchases.drop("file_name", "record_no"))


STREAM_PURCHASE_LOAD_SQL = f"""
WITH {PURCHASE_RECORDS_CTE}
SELECT record_id, {PURCHASE_COLUMNS} FROM checked_records WHERE reason IS NULL
"""


def stream_review_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent reviews and classify each review version once."""
    location = new_folder(spark, "review_versions")
    ingest.start_resend_filter(_reviews(spark, data_dir), location).awaitTermination()
    return ingest.review_versions_table(spark, location).read()


STREAM_REVIEW_RESENDS_SQL = f"""
SELECT review_id, cid, {POSITIVE_REVIEW_EXPR} AS positive_review
FROM (SELECT DISTINCT review_id, cid, review_str FROM movie_review)
"""


def stream_behavior_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's metrics from the purchase and review streams."""
    purchases = _purchases(spark, data_dir)
    classified = classify_reviews(_reviews(spark, data_dir))
    location = new_folder(spark, "behavior_metric")
    totals.start_behavior_metric(purchases, classified, location).awaitTermination()
    return totals.behavior_metric_table(spark, location).read()


STREAM_BEHAVIOR_METRIC_SQL = f"""
WITH {EVENTS_CTE}
SELECT customer_id, {EVENT_AGGREGATES}, max(occurred_at) AS last_seen FROM events GROUP BY ALL
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and country as invoice lines arrive."""
    location = new_folder(spark, "daily_revenue")
    totals.start_daily_revenue(_purchases(spark, data_dir), location).awaitTermination()
    return totals.daily_revenue_table(spark, location).read()


STREAM_DAILY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT invoice_date::DATE AS invoice_day, country, count(*) AS line_count,
       count(*) FILTER (quantity < 0) AS return_count, sum(amount)::DOUBLE AS net_amount
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive reviews over sliding seven-day windows."""
    classified = classify_reviews(_reviews(spark, data_dir))
    location = new_folder(spark, "sentiment_windows")
    totals.start_sentiment_windows(classified, location).awaitTermination()
    return totals.get_sentiment_windows_table(spark, location).read()


STREAM_SENTIMENT_WINDOWS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_time::DATE - days_in::INT AS window_start, count(*) AS review_count,
       sum(positive_review)::BIGINT AS review_score, avg(positive_review) AS positive_share
FROM (SELECT *, unnest(range(7)) AS days_in FROM reviews WHERE review_time IS NOT NULL)
GROUP BY ALL
"""


def stream_reviews_after_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews written within an hour after a purchase by the same customer."""
    purchases = _purchases(spark, data_dir)
    reviews = _reviews(spark, data_dir)
    location = new_folder(spark, "review_links")
    review_links.start_review_links(purchases, reviews, location).awaitTermination()
    return review_links.review_links_table(spark, location).read()


STREAM_REVIEWS_AFTER_PURCHASE_SQL = f"""
WITH {LINES_CTE}, {REVIEWS_CTE}
SELECT review_id, customer_id, review_time, count(*) AS line_count,
       sum(amount)::DOUBLE AS amount_spent
FROM (SELECT DISTINCT review_id, customer_id, review_time FROM reviews)
JOIN lines USING (customer_id)
WHERE quantity > 0 AND invoice_date BETWEEN review_time - INTERVAL 1 HOUR AND review_time
GROUP BY ALL
"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases and reviews as they arrive."""
    purchases = _purchases(spark, data_dir)
    classified = classify_reviews(_reviews(spark, data_dir))
    location = new_folder(spark, "sessions")
    sessions.start_customer_sessions(purchases, classified, location).awaitTermination()
    customer_sessions = sessions.sessions_table(spark, location).read()
    return with_spend_as_double(customer_sessions.drop("first_day", "last_day"))


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
paused AS (
    SELECT *, occurred_at - lag(occurred_at) OVER in_time > INTERVAL 30 MINUTE AS follows_pause
    FROM events WHERE occurred_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY occurred_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY occurred_at)
                  AS session_no
    FROM paused
)
SELECT customer_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(line) AS line_count, count(review) AS review_count,
       coalesce(sum(amount), 0)::DOUBLE AS amount_spent
FROM numbered GROUP BY customer_id, session_no
"""


def stream_spend_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each customer's cumulative spend first reached 1000, 10000 and 100000."""
    location = new_folder(spark, "milestones")
    milestones.start_spend_milestones(
        _purchases(spark, data_dir), location
    ).awaitTermination()
    return milestones.milestones_table(spark, location).read()


STREAM_SPEND_MILESTONES_SQL = f"""
WITH {LINES_CTE},
running AS (
    SELECT customer_id, invoice_date, unnest([1000, 10000, 100000]) AS milestone,
           sum(amount) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spend
    FROM lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT customer_id, milestone, min(invoice_date) AS reached_at,
       arg_min(spend, invoice_date)::DOUBLE AS amount_spent
FROM running WHERE spend >= milestone GROUP BY ALL
"""
