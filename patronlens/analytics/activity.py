"""A unified customer event table of purchases and reviews, with time-based aggregations.

All variants of a `cid` are normalized to one `customer_id`, and rows without a customer are
dropped. Event measures are additive, so totals can be re-aggregated, and a single aggregation
over the union replaces two aggregations and an outer join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lead,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from patronlens.analytics.metric import MEASURES
from patronlens.functions.customers import parse_customer_id
from patronlens.functions.money import MONEY, line_amount
from patronlens.functions.numbers import as_double, safe_divide, sum_or_zero
from patronlens.functions.times import month_start
from patronlens.workspace import materialize


def with_customer_id(reviews: DataFrame) -> DataFrame:
    """Parse `cid` into `customer_id` and drop reviews without a valid id."""
    parsed = reviews.withColumn("customer_id", parse_customer_id(col("cid")))
    return parsed.filter(col("customer_id").isNotNull())


def reviews_per_customer(classified: DataFrame) -> DataFrame:
    """Aggregate `review_count` and `review_score` per customer, across all `cid` variants."""
    return (
        with_customer_id(classified)
        .groupBy("customer_id")
        .agg(
            count("*").alias("review_count"),
            F.sum("positive_review").alias("review_score"),
        )
    )


def review_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for customers outer-joined to `reviews_per_customer`."""
    return [
        count("review_count").alias("reviewer_count"),
        sum_or_zero("review_count").alias("review_count"),
        sum_or_zero("review_score").alias("review_score"),
        safe_divide(F.sum("review_score"), F.sum("review_count")).alias(
            "positive_share"
        ),
    ]


def purchase_events(purchases: DataFrame) -> DataFrame:
    """Build the purchase rows of `customer_events`."""
    return purchases.filter(col("customer_id").isNotNull()).withColumns(
        {
            "occurred_at": col("invoice_date"),
            "amount_spent": line_amount(),
            "line_count": lit(1),
        }
    )


def customer_events(
    purchases: DataFrame, classified: DataFrame, review_time_col: str = "review_time"
) -> DataFrame:
    """Union purchase lines and reviews into events with `occurred_at` and additive measures.

    `amount_spent` and `line_count` are null for reviews; `review_count` and `review_score` are null
    for purchases. `review_time_col` holds a review's event time. Other purchase columns are kept.
    """
    review_events = with_customer_id(classified).select(
        "customer_id",
        col(review_time_col).cast("timestamp_ntz").alias("occurred_at"),
        lit(1).alias("review_count"),
        col("positive_review").alias("review_score"),
    )
    return purchase_events(purchases).unionByName(
        review_events, allowMissingColumns=True
    )


def dated_events(
    purchases: DataFrame, classified: DataFrame, review_time_col: str = "review_time"
) -> DataFrame:
    """Return the `customer_events` with a non-null `occurred_at`."""
    events = customer_events(purchases, classified, review_time_col)
    return events.filter(col("occurred_at").isNotNull())


def measure_aggregates() -> list[Column]:
    """Return a sum per measure, aliased to its name; null if it has no non-null values."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def customer_totals(events: DataFrame, *periods: Column) -> DataFrame:
    """Sum the measures per customer and, optionally, per period. Spend stays an exact decimal."""
    return events.groupBy("customer_id", *periods).agg(*measure_aggregates())


def with_spend_as_double(totals: DataFrame) -> DataFrame:
    """Cast `amount_spent` from decimal to double for final output."""
    return totals.withColumn("amount_spent", as_double("amount_spent"))


def build_cutoff_snapshots(
    purchases: DataFrame, classified: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return customer totals for events invoiced or delivered before `cutoff`, and overall."""
    events = customer_events(purchases, classified, "delivery_date")
    totals = materialize(
        customer_totals(events, (col("occurred_at") < cutoff).alias("is_old"))
    )
    return totals.filter("is_old").drop("is_old"), customer_totals(totals)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers added, changed or removed between two snapshots of customer totals."""

    def as_struct(snapshot: DataFrame, name: str) -> DataFrame:
        normalized = snapshot.withColumn(
            "amount_spent", col("amount_spent").cast(MONEY)
        )
        return normalized.select("customer_id", struct(*MEASURES).alias(name))

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
    )
    changes = (
        as_struct(old, "old")
        .join(as_struct(new, "new"), "customer_id", "full_outer")
        .select(
            "customer_id",
            change_type.alias("change_type"),
            *(
                col(side)[m].alias(f"{side}_{m}")
                for m in MEASURES
                for side in ("old", "new")
            ),
        )
        .filter(col("change_type").isNotNull())
    )
    return changes.withColumns(
        {c: as_double(c) for c in ("old_amount_spent", "new_amount_spent")}
    )


def metric_history(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of cumulative totals, one row per customer and active month.

    A row is valid from the first day of the next month until the customer's next row; `valid_to` is
    null for the current row. Reviews use their delivery date, and undated lines are excluded.
    """
    events = dated_events(purchases, classified, "delivery_date")
    valid_from = add_months(month_start(col("occurred_at")), 1).alias("valid_from")
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    history = customer_totals(events, valid_from).select(
        "customer_id",
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
        *(F.sum(measure).over(customer_window).alias(measure) for measure in MEASURES),
    )
    return with_spend_as_double(history)


def rolling_activity(
    purchases: DataFrame, classified: DataFrame, days: int = 30
) -> DataFrame:
    """Sum the measures per customer and active day over the trailing `days`, including that day.

    Events are pre-aggregated by day, so a window holds at most one row per calendar day.
    """
    events = dated_events(purchases, classified)
    daily = customer_totals(
        events, col("occurred_at").cast("date").alias("activity_date")
    )
    window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    rolling = daily.withColumns(
        {m: zeroifnull(F.sum(m).over(window)) for m in MEASURES}
    )
    return with_spend_as_double(rolling)
