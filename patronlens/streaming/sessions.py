"""Sessionize customer activity, allowing late events to extend or merge sessions.

Spark's session windows need a watermark to emit changes, which would drop late events. Instead,
each batch is aggregated into partial sessions, which are merged with stored sessions that fall
within the inactivity gap.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from patronlens.analytics.activity import dated_events
from patronlens.functions.money import MONEY
from patronlens.functions.numbers import sum_or_zero
from patronlens.functions.times import period_number
from patronlens.sources.batch_tables import KeyedTable
from patronlens.streaming.reach import build_pushdown_filter
from patronlens.streaming.sinks import start_foreach_batch
from patronlens.workspace import materialize


def sessions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `start_customer_sessions`, sorted by session dates."""
    schema = (
        "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        f"line_count bigint, review_count bigint, amount_spent {MONEY}, "
        "first_day date, last_day date"
    )
    key_cols = ["customer_id", "session_start"]
    sort_cols = ["first_day", "last_day", "customer_id"]
    return KeyedTable(spark, location, schema, key_cols, sorted_by=sort_cols)


def start_customer_sessions(
    purchases: DataFrame,
    classified: DataFrame,
    location: str,
    interval: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain each customer's sessions. Inactivity longer than `gap` starts a new session."""
    table = sessions_table(purchases.sparkSession, location)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_new():
            table.upsert(_merged(_build_partial_sessions(batch_df, gap), gap), batch_id)
            return
        partial_sessions = materialize(_build_partial_sessions(batch_df, gap))
        candidates = materialize(
            find_candidate_sessions(table.read(), partial_sessions, gap)
        )
        table.upsert(
            _merged(partial_sessions.unionByName(candidates), gap),
            batch_id,
            removed=candidates,
        )

    events = dated_events(purchases, classified).select(
        "customer_id", "occurred_at", "line_count", "review_count", "amount_spent"
    )
    return start_foreach_batch(events, table, write_batch, interval)


def _build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each customer's events into periods of length `gap`.

    Events in the same period always belong to the same session. This limits even high-volume
    customers to one row per period.
    """
    event_time = col("occurred_at")
    spans = events.withColumns({"session_start": event_time, "session_end": event_time})
    return _merge_session_spans(spans, period_number(event_time, gap))


def find_candidate_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Find stored sessions that `partial_sessions` may extend, skipping data for other days."""
    start = col("session_start") - gap
    end = col("session_end") + gap
    pushdown_filter = build_pushdown_filter(
        partial_sessions, start, end, first_day="first_day", last_day="last_day"
    )
    customer_bounds = partial_sessions.groupBy("customer_id").agg(
        F.min(start).alias("reach_start"), F.max(end).alias("reach_end")
    )
    return (
        sessions.filter(pushdown_filter)
        .join(customer_bounds, "customer_id")
        .filter(col("session_end") >= col("reach_start"))
        .filter(col("session_start") <= col("reach_end"))
        .select(sessions.columns)
    )


def _merged(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's session spans that overlap or are at most `gap` apart."""
    window_spec = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "follows_pause", col("session_start") > max_previous_end + gap
    )
    return _merge_session_spans(flagged_df, count_if("follows_pause").over(window_spec))


def _merge_session_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy("customer_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                sum_or_zero(c).alias(c)
                for c in ("line_count", "review_count", "amount_spent")
            ),
        )
        .withColumn("first_day", col("session_start").cast("date"))
        .withColumn("last_day", col("session_end").cast("date"))
        .drop("group")
    )
