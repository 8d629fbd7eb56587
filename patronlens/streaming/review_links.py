"""Link reviews to purchases that the same customer made shortly before.

A stream-stream join would pair every review with every line item of a high-volume customer in a
single task. Instead, this job logs both streams per customer and timestamp, and uses running sums
to recompute totals only for reviews close in time to a batch's events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from patronlens.analytics.activity import with_customer_id
from patronlens.analytics.sales import filter_complete_sales
from patronlens.functions.money import MONEY, line_amount
from patronlens.functions.times import period_number
from patronlens.operators.joins import Lookup
from patronlens.operators.timeline import with_range_totals
from patronlens.sources.batch_tables import KeyedTable
from patronlens.streaming.event_log import EventLog
from patronlens.streaming.sinks import start_foreach_batch
from patronlens.workspace import materialize

# Rows with a `review_id` are reviews; the others aggregate the line items at that timestamp.
_EVENT_LOG_COLUMNS = (
    f"review_id bigint, lines bigint, priced_lines bigint, amount {MONEY}"
)


def review_links_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `start_review_links`."""
    schema = (
        "review_id bigint, customer_id bigint, review_time timestamp_ntz, "
        "line_count bigint, amount_spent double"
    )
    return KeyedTable(
        spark, location, schema, ["review_id", "customer_id", "review_time"]
    )


def start_review_links(
    purchases: DataFrame,
    reviews: DataFrame,
    location: str,
    interval: str | None = None,
    span: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain one row per review with the reviewer's purchase totals over the preceding `span`.

    Both window bounds are inclusive, and either side may arrive first. Resent reviews are
    deduplicated, and reviews without matching sales are omitted.
    """
    table = review_links_table(purchases.sparkSession, location)
    event_log = EventLog(
        purchases.sparkSession, f"{location}/events", _EVENT_LOG_COLUMNS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = event_log.append(_aggregate_by_timestamp(batch_df), batch_id)
        if table.is_new():
            table.upsert(_build_review_links(new_events, new_events, span), batch_id)
            return
        nearby_events = materialize(
            _find_nearby_events(
                event_log.around(new_events, 2 * span), new_events, span
            )
        )
        table.upsert(
            _build_review_links(
                nearby_events.filter("is_affected"), nearby_events, span
            ),
            batch_id,
        )

    sale_events = filter_complete_sales(purchases, "customer_id").select(
        "customer_id",
        col("invoice_date").alias("occurred_at"),
        line_amount().alias("amount"),
    )
    review_events = with_customer_id(reviews).select(
        "customer_id", col("review_time").alias("occurred_at"), "review_id"
    )
    events = sale_events.unionByName(review_events.dropna(), allowMissingColumns=True)
    return start_foreach_batch(
        events.filter(col("occurred_at").isNotNull()), table, write_batch, interval
    )


def _aggregate_by_timestamp(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id", "occurred_at", "review_id").agg(
        count_if(col("review_id").isNull()).alias("lines"),
        count("amount").alias("priced_lines"),
        F.sum("amount").alias("amount"),
    )


def _find_nearby_events(
    history: DataFrame, new_events: DataFrame, span: timedelta
) -> DataFrame:
    """Return logged events in the same `span`-sized period as a new event, or an adjacent one.

    Reviews in a new event's period or the next are flagged `is_affected`. The previous period is
    included because its line items contribute to those reviews' totals.
    """
    period = period_number(col("occurred_at"), span)
    period_lookup = Lookup.of(
        new_events.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("customer_id", (period + col("step")).alias("period"))
        .agg(bool_or(col("step") >= 0).alias("is_affected"))
    )
    return period_lookup.join_onto(
        history.withColumn("period", period), ["customer_id", "period"]
    )


def _build_review_links(
    review_source: DataFrame, sales_source: DataFrame, span: timedelta
) -> DataFrame:
    is_review = col("review_id").isNotNull()
    reviews = review_source.filter(is_review).select(
        "review_id", "customer_id", col("occurred_at").alias("review_time")
    )
    lookback_bounds = (-span, timedelta.resolution)
    review_totals = with_range_totals(
        reviews.distinct(),
        sales_source.filter(~is_review),
        keys=["customer_id"],
        row_time="review_time",
        event_time="occurred_at",
        totals={
            "line_count": ("lines", *lookback_bounds),
            "priced_count": ("priced_lines", *lookback_bounds),
            "amount_spent": ("amount", *lookback_bounds),
        },
    )
    amount_spent = when(col("priced_count") > 0, col("amount_spent"))
    return review_totals.filter(col("line_count") > 0).withColumn(
        "amount_spent", amount_spent
    )
