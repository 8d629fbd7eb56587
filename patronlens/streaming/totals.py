"""Streaming aggregations backed by Spark's state store. Each batch upserts the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from patronlens.analytics.activity import customer_events, measure_aggregates
from patronlens.functions.money import is_return, line_amount
from patronlens.sources.batch_tables import KeyedTable
from patronlens.streaming.sinks import start_foreach_batch


def behavior_metric_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `start_behavior_metric`."""
    schema = (
        "customer_id bigint, amount_spent double, "
        "review_count bigint, review_score bigint, last_seen timestamp_ntz"
    )
    return KeyedTable(spark, location, schema, ["customer_id"])


def start_behavior_metric(
    purchases: DataFrame,
    classified: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's total spend, review metrics and last activity timestamp."""
    table = behavior_metric_table(purchases.sparkSession, location)
    totals = (
        customer_events(purchases, classified)
        .groupBy("customer_id")
        .agg(*measure_aggregates(), F.max("occurred_at").alias("last_seen"))
    )
    return start_foreach_batch(totals, table, table.upsert, interval)


def daily_revenue_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `start_daily_revenue`."""
    schema = (
        "invoice_day date, country string, "
        "line_count bigint, return_count bigint, net_amount double"
    )
    return KeyedTable(spark, location, schema, ["invoice_day", "country"])


def start_daily_revenue(
    purchases: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain revenue per day and country. Late line items update their invoice day's totals."""
    table = daily_revenue_table(purchases.sparkSession, location)
    totals = (
        purchases.filter(col("invoice_date").isNotNull())
        .groupBy(col("invoice_date").cast("date").alias("invoice_day"), "country")
        .agg(
            count("*").alias("line_count"),
            count_if(is_return()).alias("return_count"),
            F.sum(line_amount()).alias("net_amount"),
        )
    )
    return start_foreach_batch(totals, table, table.upsert, interval)


def get_sentiment_windows_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `start_sentiment_windows`."""
    schema = "window_start date, review_count bigint, review_score bigint, positive_share double"
    return KeyedTable(spark, location, schema, ["window_start"])


def start_sentiment_windows(
    classified: DataFrame, location: str, interval: str | None = None, days: int = 7
) -> StreamingQuery:
    """Maintain the positive review share over sliding `days`-day windows starting each midnight."""
    table = get_sentiment_windows_table(classified.sparkSession, location)
    windows = (
        classified.groupBy(window("review_time", f"{days} days", "1 day"))
        .agg(
            count("*").alias("review_count"),
            F.sum("positive_review").alias("review_score"),
            avg("positive_review").alias("positive_share"),
        )
        .withColumn("window_start", col("window.start").cast("date"))
    )
    return start_foreach_batch(windows, table, table.upsert, interval)
