"""Event history that streaming jobs use to recompute results when late data arrives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.sources.batch_tables import AppendTable
from patronlens.streaming.reach import build_pushdown_filter


class EventLog:
    """Append-only log of events with `customer_id`, `occurred_at` and additional columns.

    Events are sorted by day and customer so that reads can skip irrelevant days and customer ID
    ranges. Filtering is coarse, so a read may return a superset of the requested events.
    """

    def __init__(self, spark: SparkSession, location: str, extra_columns_ddl: str):
        schema = f"customer_id bigint, occurred_at timestamp_ntz, {extra_columns_ddl}, day date"
        self._table = AppendTable(
            spark, location, schema, sorted_by=["day", "customer_id"]
        )

    def append(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch of events idempotently and return the stored rows for that batch."""
        self._table.append(
            events.withColumn("day", col("occurred_at").cast("date")), batch_id
        )
        return self._table.read_batch(batch_id).drop("day")

    def since(self, new_events: DataFrame) -> DataFrame:
        """For each new event, read the same customer's events from that day onward."""
        return self._reached_by(new_events, col("occurred_at"), None)

    def around(self, new_events: DataFrame, margin: timedelta) -> DataFrame:
        """For each new event, read the same customer's events within `margin` of it."""
        event_time = col("occurred_at")
        return self._reached_by(new_events, event_time - margin, event_time + margin)

    def _reached_by(
        self, new_events: DataFrame, start: Column, end: Column | None
    ) -> DataFrame:
        pushdown_filter = build_pushdown_filter(
            new_events, start, end, first_day="day", last_day="day"
        )
        return self._table.read().filter(pushdown_filter).drop("day")
