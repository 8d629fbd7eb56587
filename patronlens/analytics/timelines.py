"""As-of joins and time-range aggregations that relate returns and reviews to purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from patronlens.analytics.activity import with_customer_id
from patronlens.functions.customers import parse_customer_id
from patronlens.functions.money import is_return, is_sale, line_amount
from patronlens.functions.numbers import as_double
from patronlens.functions.times import interval_to_seconds
from patronlens.operators.joins import prefilter_by_join_keys
from patronlens.operators.timeline import with_latest_event, with_range_totals
from patronlens.workspace import materialize

_REVIEW_COLUMNS = ["review_id", "customer_id", "review_time", "positive_review"]


def match_returns(purchases: DataFrame) -> DataFrame:
    """As-of join each return line to the customer's latest sale of the same product, if any."""
    return_columns = [
        "invoice_number",
        "stock_code",
        "customer_id",
        "invoice_date",
        "quantity",
    ]
    return_lines = materialize(purchases.filter(is_return()).select(return_columns))
    join_keys = ["customer_id", "stock_code"]
    returns_with_sale = with_latest_event(
        return_lines,
        prefilter_by_join_keys(purchases.filter(is_sale()), return_lines, join_keys),
        keys=join_keys,
        row_time="invoice_date",
        event_time="invoice_date",
        details=["invoice_number", "quantity"],
        name="sale",
    )
    returned_at = col("invoice_date")
    sold_at = col("sale.invoice_date")
    return returns_with_sale.select(
        *return_columns,
        col("sale.invoice_number").alias("sale_invoice_number"),
        sold_at.alias("sale_date"),
        col("sale.quantity").alias("sale_quantity"),
        datediff(returned_at.cast("date"), sold_at.cast("date")).alias(
            "days_to_return"
        ),
    )


def review_last_purchase(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Join each review to the customer's latest sale at or before `review_time`, if any."""
    reviews_with_customer_id = classified.withColumn(
        "customer_id", parse_customer_id(col("cid"))
    )
    reviews_with_sale = with_latest_event(
        reviews_with_customer_id.select(_REVIEW_COLUMNS),
        purchases.filter(is_sale()),
        keys=["customer_id"],
        row_time="review_time",
        event_time="invoice_date",
        details=["invoice_number"],
        name="sale",
    )
    return reviews_with_sale.select(
        *_REVIEW_COLUMNS,
        "sale.invoice_number",
        "sale.invoice_date",
        interval_to_seconds(col("review_time") - col("sale.invoice_date")).alias(
            "seconds_since"
        ),
    )


def spend_around_reviews(
    purchases: DataFrame, classified: DataFrame, span: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the customer's net spend in the `span` before and after each timestamped review.

    A purchase line at exactly `review_time` counts toward `spend_after`.
    """
    zero_offset = timedelta(0)
    reviews = with_range_totals(
        with_customer_id(classified)
        .filter(col("review_time").isNotNull())
        .select(_REVIEW_COLUMNS),
        purchases.withColumn("amount", line_amount()),
        keys=["customer_id"],
        row_time="review_time",
        event_time="invoice_date",
        totals={
            "spend_before": ("amount", -span, zero_offset),
            "spend_after": ("amount", zero_offset, span),
        },
    )
    return reviews.select(
        *_REVIEW_COLUMNS, as_double("spend_before"), as_double("spend_after")
    )
