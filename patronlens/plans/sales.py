"""Plans for invoice, revenue, product and returns analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.analytics import sales, timelines
from patronlens.functions.numbers import as_double
from patronlens.jobs.star_schema import SalesStar
from patronlens.plans.common import load_purchases_and_reviews
from patronlens.plans.sql_parts import LINES_CTE, REVIEWERS_CTE
from patronlens.sources.dataset import Dataset
from patronlens.workspace import new_folder

_LAST_QUARTER_START = date(2021, 10, 1)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase lines into one row per invoice and customer."""
    return sales.invoice_totals(Dataset(spark, data_dir).purchases())


INVOICE_TOTALS_SQL = f"""
WITH {LINES_CTE}
SELECT invoice_number, customer_id, min(invoice_date) AS invoice_date, count(*) AS line_count,
       count(DISTINCT stock_code) AS product_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS amount
FROM lines WHERE invoice_number IS NOT NULL GROUP BY ALL
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, returns, invoices and buyers by country and month, with all subtotals."""
    return sales.revenue_rollup(Dataset(spark, data_dir).purchases())


REVENUE_ROLLUP_SQL = f"""
WITH {LINES_CTE}
SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month_start) + 1] AS grain,
       country, month_start, count(*) AS line_count,
       count(DISTINCT invoice_number) AS invoice_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount), 0)::DOUBLE AS net_amount,
       coalesce(-sum(amount) FILTER (quantity < 0), 0)::DOUBLE AS returned_amount
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM lines)
GROUP BY CUBE (country, month_start) HAVING count(*) > 0
"""


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales facts joined to their dimensions after a backfill and a quarterly load."""
    purchases = Dataset(spark, data_dir).purchases()
    star_schema = SalesStar(spark, new_folder(spark, "sales_star"))
    is_recent = (col("invoice_date") >= _LAST_QUARTER_START).eqNullSafe(True)
    star_schema.load(purchases.filter(~is_recent), "backlog")
    star_schema.load(purchases.filter(is_recent), "last-quarter")
    return star_schema.sales().withColumn("amount", as_double("amount"))


def _surrogate_key_sql(natural_key: str) -> str:
    rank_expr = f"dense_rank() OVER (ORDER BY {natural_key} IS NULL, {natural_key}_is_new, {natural_key})"
    return f"if({natural_key} IS NULL, 0, {rank_expr})"


SALES_STAR_SCHEMA_SQL = f"""
WITH {LINES_CTE},
facts AS (
    SELECT invoice_date::DATE AS sale_date, customer_id, stock_code, country,
           coalesce(invoice_date >= '{_LAST_QUARTER_START}', false) AS is_recent,
           count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS amount
    FROM lines GROUP BY ALL
),
marked AS (
    SELECT *, bool_and(is_recent) OVER (PARTITION BY customer_id) AS customer_id_is_new,
           bool_and(is_recent) OVER (PARTITION BY stock_code) AS stock_code_is_new,
           bool_and(is_recent) OVER (PARTITION BY country) AS country_is_new
    FROM facts
)
SELECT sale_date, {_surrogate_key_sql("customer_id")} AS customer_key, customer_id,
       {_surrogate_key_sql("stock_code")} AS product_key, stock_code,
       {_surrogate_key_sql("country")} AS country_key, country, line_count, units, amount
FROM marked
"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines into sales and return metrics per product."""
    return sales.product_summary(Dataset(spark, data_dir).purchases())


PRODUCT_SUMMARY_SQL = f"""
WITH {LINES_CTE}
SELECT stock_code, first(detail ORDER BY uses DESC, detail) AS detail,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate,
       coalesce(sum(amount), 0)::DOUBLE AS net_amount,
       count(DISTINCT customer_id) FILTER (quantity > 0) AS buyer_count
FROM (SELECT *, count(detail) OVER (PARTITION BY stock_code, detail) AS uses FROM lines)
WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def product_buyer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review activity and positive share across each product's buyers."""
    return sales.product_buyer_sentiment(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


PRODUCT_BUYER_SENTIMENT_SQL = f"""
WITH {REVIEWERS_CTE},
buyers AS (
    SELECT DISTINCT stock_code, customer_id FROM user_purchase
    WHERE quantity > 0 AND stock_code IS NOT NULL AND customer_id IS NOT NULL
)
SELECT stock_code, count(*) AS buyer_count, count(r.review_count) AS reviewer_count,
       coalesce(sum(r.review_count), 0)::BIGINT AS review_count,
       coalesce(sum(r.review_score), 0)::BIGINT AS review_score,
       sum(r.review_score) / sum(r.review_count) AS positive_share
FROM buyers LEFT JOIN reviewers r USING (customer_id) GROUP BY stock_code
"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return time."""
    return timelines.match_returns(Dataset(spark, data_dir).purchases())


RETURN_MATCHING_SQL = """
SELECT r.invoice_number, r.stock_code, r.customer_id, r.invoice_date, r.quantity,
       s.invoice_number AS sale_invoice_number, s.invoice_date AS sale_date,
       s.quantity AS sale_quantity,
       (r.invoice_date::DATE - s.invoice_date::DATE)::INT AS days_to_return
FROM (SELECT *, row_number() OVER () AS line FROM user_purchase WHERE quantity < 0) r
LEFT JOIN (SELECT * FROM user_purchase WHERE quantity > 0) s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
   AND s.invoice_date <= r.invoice_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY line
    ORDER BY s.invoice_date DESC, s.invoice_number DESC NULLS LAST, s.quantity DESC
)
"""
