"""Plans for data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics import quality, resends
from patronlens.analytics.classification import classify_reviews
from patronlens.plans.sql_parts import (
    AMOUNT_EXPR,
    IS_CURRENT_VERSION_EXPR,
    LINES_CTE,
    PURCHASE_COLUMNS,
    REVIEWS_CTE,
)
from patronlens.schemas import PURCHASE_TEXT_LIMITS, PURCHASES_SCHEMA
from patronlens.sources.dataset import Dataset
from patronlens.sources.purchase_files import read_purchase_records, drop_headers


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and range of each purchase column."""
    return quality.column_profile(Dataset(spark, data_dir).purchases())


_RANGE_EXPRESSIONS = (
    {name: name for name in PURCHASES_SCHEMA.names}
    | {name: f"length({name})" for name in PURCHASE_TEXT_LIMITS}
    | {"invoice_date": "trunc(epoch(invoice_date))"}
)

PURCHASE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           min({range_expr})::DOUBLE AS min_value, max({range_expr})::DOUBLE AS max_value
    FROM user_purchase
    """ for name, range_expr in _RANGE_EXPRESSIONS.items())


def repeated_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase lines and the excess amount they contribute."""
    return quality.find_duplicate_purchase_lines(Dataset(spark, data_dir).purchases())


REPEATED_PURCHASE_LINES_SQL = f"""
SELECT {PURCHASE_COLUMNS}, copies, ((copies - 1) * {AMOUNT_EXPR})::DOUBLE AS excess_amount
FROM (SELECT *, count(*) AS copies FROM user_purchase GROUP BY ALL)
WHERE copies > 1
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced above or below their product's median by a factor of ten or more."""
    return quality.price_outliers(Dataset(spark, data_dir).purchases())


PRICE_OUTLIERS_SQL = """
SELECT invoice_number, stock_code, customer_id, quantity, price::DOUBLE AS unit_price,
       usual::DOUBLE AS median_price
FROM (
    SELECT *, unit_price::DECIMAL(18, 4) AS price,
           median(unit_price::DECIMAL(18, 4)) OVER (PARTITION BY stock_code) AS usual
    FROM user_purchase WHERE stock_code IS NOT NULL AND unit_price > 0
)
WHERE price >= 10 * usual OR 10 * price <= usual
"""


def reviewer_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each raw `cid` to a buyer, or report why it is unmatched."""
    dataset = Dataset(spark, data_dir)
    return quality.reviewer_id_audit(dataset.reviews(), dataset.purchases())


REVIEWER_ID_AUDIT_SQL = f"""
WITH {REVIEWS_CTE},
ids AS (
    SELECT cid, customer_id, count(*) AS review_rows,
           nullif(count(customer_id) OVER (PARTITION BY customer_id), 0) AS spellings
    FROM reviews GROUP BY cid, customer_id
)
SELECT *, CASE
    WHEN cid IS NULL THEN 'missing'
    WHEN customer_id IS NULL THEN 'invalid'
    WHEN NOT EXISTS (FROM user_purchase p WHERE p.customer_id = ids.customer_id) THEN 'no_purchases'
    WHEN spellings > 1 THEN 'ambiguous'
    ELSE 'matched'
END AS status
FROM ids
"""


def review_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily vendor deliveries: missing days and duplicate, late and incomplete rows."""
    return quality.review_delivery_report(Dataset(spark, data_dir).reviews())


REVIEW_DELIVERY_REPORT_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE
               AS delivery_date
    FROM movie_review
),
delivered AS (
    SELECT *, delivery_date = min(delivery_date) OVER (PARTITION BY review_id) AS is_first_day
    FROM movie_review
)
SELECT delivery_date, count(review_id) AS row_count,
       count(DISTINCT review_id) FILTER (is_first_day) AS new_count,
       row_count - new_count AS repeat_count,
       count(review_id) FILTER (delivery_date - review_time::DATE >= 2) AS late_count,
       count(review_id) FILTER (coalesce(cid, '') = '') AS no_cid_count,
       count(review_id) FILTER (coalesce(review_str, '') = '') AS no_text_count
FROM calendar LEFT JOIN delivered USING (delivery_date)
GROUP BY delivery_date
"""


def metric_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose metrics would change after deduplicating purchases and reviews."""
    dataset = Dataset(spark, data_dir)
    return resends.deduplication_impact(dataset.purchases(), dataset.reviews())


METRIC_WITHOUT_REPEATS_SQL = f"""
WITH {LINES_CTE}, {REVIEWS_CTE},
counted(customer_id, amount, review, positive, once) AS (
    SELECT customer_id, amount, NULL, NULL,
           1 = row_number() OVER (PARTITION BY {", ".join(PURCHASES_SCHEMA.names)})
    FROM lines
    UNION ALL
    SELECT customer_id, NULL, 1, positive_review, {IS_CURRENT_VERSION_EXPR} FROM reviews
)
SELECT customer_id, if(bool_or(once), 'changed', 'removed') AS change_type,
       sum(amount)::DOUBLE AS old_amount_spent,
       (sum(amount) FILTER (once))::DOUBLE AS new_amount_spent,
       sum(review)::BIGINT AS old_review_count,
       (sum(review) FILTER (once))::BIGINT AS new_review_count,
       sum(positive)::BIGINT AS old_review_score,
       (sum(positive) FILTER (once))::BIGINT AS new_review_score
FROM counted WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING sum(amount) FILTER (NOT once) <> 0 OR count(review) FILTER (NOT once) > 0
"""


def review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edited reviews and flag changes to their label or author."""
    return resends.review_edits(classify_reviews(Dataset(spark, data_dir).reviews()))


REVIEW_EDITS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id, count(DISTINCT (cid, review_str)) AS version_count, count(*) AS delivery_count,
       min(arrived) AS first_delivered, max(arrived) AS last_edited,
       count(DISTINCT positive_review) > 1 AS label_changed,
       count(DISTINCT [cid]) > 1 AS cid_changed
FROM (
    SELECT *, min(delivery_date) OVER (PARTITION BY review_id, cid, review_str) AS arrived
    FROM reviews
)
GROUP BY review_id HAVING version_count > 1
"""


def purchase_upload_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each purchase upload duplicates from earlier uploads, by original file."""
    records = read_purchase_records(
        spark, Dataset(spark, data_dir).location("purchase_csv")
    )
    return resends.upload_overlaps(drop_headers(records))


PURCHASE_UPLOAD_OVERLAPS_SQL = """
SELECT file_name, first_file, count(*) AS resent_count, record_count,
       resent_count / record_count AS resent_share
FROM (
    SELECT file_name, min(file_name) OVER (PARTITION BY record_text) AS first_file,
           count(*) OVER (PARTITION BY file_name) AS record_count
    FROM purchase_csv WHERE record_no <> 1
)
WHERE first_file <> file_name GROUP BY file_name, first_file, record_count
"""
