"""Plans for incremental table loads and change tracking."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronlens.analytics import activity
from patronlens.jobs import merges
from patronlens.jobs.review_load import load_deliveries, read_deliveries
from patronlens.plans.common import make_scratch_table_name, load_purchases_and_reviews
from patronlens.plans.sql_parts import (
    EVENT_AGGREGATES,
    EVENTS_CTE,
    IS_CURRENT_VERSION_EXPR,
    REVIEWS_CTE,
)
from patronlens.sources.dataset import Dataset
from patronlens.sources.purchase_files import read_purchase_records
from patronlens.sources.staging import stage_parquet
from patronlens.workspace import new_folder

_NOVEMBER = date(2021, 11, 1)
_END_OF_NOVEMBER = date(2021, 11, 30)
_DECEMBER = date(2021, 12, 1)


def _build_batch_filters(time_column: str) -> dict[str, Column]:
    """Return filters for a backfill batch (including null dates) and two incremental batches."""
    timestamp = col(time_column)
    return {
        "backlog": timestamp.isNull() | (timestamp < _NOVEMBER),
        "november": (timestamp >= _NOVEMBER) & (timestamp < _DECEMBER),
        "from-december": timestamp >= _DECEMBER,
    }


def review_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classified reviews after a backfill, an incremental load and a November rerun."""
    reviews = Dataset(spark, data_dir).reviews()
    table = make_scratch_table_name(spark, "classified_review")
    load_deliveries(reviews, table, end=_END_OF_NOVEMBER)
    load_deliveries(reviews, table, start=_DECEMBER)
    load_deliveries(reviews, table, _NOVEMBER, _END_OF_NOVEMBER)
    return read_deliveries(spark, table)


REVIEW_DAILY_LOAD_SQL = f"""
WITH {REVIEWS_CTE}
SELECT delivery_date, review_id, cid, positive_review FROM reviews
"""


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reviews in three batches and return the latest version of each review."""
    reviews = Dataset(spark, data_dir).reviews()
    location = new_folder(spark, "latest_reviews")
    for batch_filter in _build_batch_filters("delivery_date").values():
        merges.upsert_reviews(reviews.filter(batch_filter), location)
    return merges.latest_reviews_table(spark, location).read().drop("review_str")


REVIEW_UPSERT_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id, cid, positive_review, delivery_date,
       min(delivery_date) OVER (PARTITION BY review_id) AS first_delivered
FROM reviews
QUALIFY {IS_CURRENT_VERSION_EXPR}
"""


def purchase_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier uploads, then the latest one, and return the landing table."""
    records = read_purchase_records(
        spark, Dataset(spark, data_dir).location("purchase_csv")
    )
    location = new_folder(spark, "landing")
    is_latest = col("file_name") == records.agg(F.max("file_name")).first()[0]
    merges.merge_uploads(records.filter(~is_latest), location)
    merges.merge_uploads(records.filter(is_latest), location)
    return merges.landing_table(spark, location).read().drop("digest", "occurrence")


PURCHASE_UPLOAD_MERGE_SQL = """
SELECT record_id, file_name, record_no, record_text
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, record_text ORDER BY record_no) AS k
    FROM purchase_csv WHERE record_no <> 1
)
QUALIFY file_name = min(file_name) OVER (PARTITION BY record_text, k)
"""


def metric_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge purchases and reviews in three batches and return each customer's metrics."""
    purchases, classified = load_purchases_and_reviews(Dataset(spark, data_dir))
    location = new_folder(spark, "customer_totals")
    purchase_filters = _build_batch_filters("invoice_date")
    review_filters = _build_batch_filters("delivery_date")
    for batch_id in purchase_filters:
        merges.merge_customer_totals(
            purchases.filter(purchase_filters[batch_id]),
            classified.filter(review_filters[batch_id]),
            location,
            batch_id,
        )
    return activity.with_spend_as_double(
        merges.customer_totals_table(spark, location).read()
    )


METRIC_INCREMENTAL_MERGE_SQL = f"""
WITH {EVENTS_CTE}
SELECT customer_id, {EVENT_AGGREGATES} FROM events GROUP BY ALL
"""


def metric_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who are new or whose metrics have changed since the start of December."""
    purchases, classified = load_purchases_and_reviews(Dataset(spark, data_dir))
    return activity.snapshot_diff(
        *activity.build_cutoff_snapshots(purchases, classified, _DECEMBER)
    )


METRIC_SNAPSHOT_DIFF_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT customer_id, {EVENT_AGGREGATES} FROM events WHERE known_on < '{_DECEMBER}' GROUP BY ALL),
n AS (SELECT customer_id, {EVENT_AGGREGATES} FROM events GROUP BY ALL)
SELECT n.customer_id, if(o.customer_id IS NULL, 'added', 'changed') AS change_type,
       o.amount_spent AS old_amount_spent, n.amount_spent AS new_amount_spent,
       o.review_count AS old_review_count, n.review_count AS new_review_count,
       o.review_score AS old_review_score, n.review_score AS new_review_score
FROM (FROM n EXCEPT FROM o) AS n LEFT JOIN o ON n.customer_id = o.customer_id
"""


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the monthly history of customer metrics with validity ranges (SCD Type 2)."""
    history = activity.metric_history(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )
    return stage_parquet(history, new_folder(spark, "metric_history"))


METRIC_HISTORY_SQL = f"""
WITH {EVENTS_CTE},
versions AS (
    SELECT DISTINCT customer_id, last_day(known_on) + 1 AS valid_from
    FROM events WHERE known_on IS NOT NULL
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       {EVENT_AGGREGATES}
FROM versions JOIN events USING (customer_id)
WHERE known_on < valid_from
GROUP BY customer_id, valid_from
"""
