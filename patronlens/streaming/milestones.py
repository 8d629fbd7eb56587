"""Track when each customer's cumulative spend first reaches given thresholds.

A late purchase or return can shift or invalidate a milestone, so the job logs spend per customer
and timestamp and maintains each customer's balance. Each batch rolls a customer's balance back to
just before their earliest new line item and replays only the events from that point on.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from patronlens.functions.money import MONEY, line_amount
from patronlens.operators.joins import Lookup
from patronlens.operators.running import with_running_aggregates
from patronlens.operators.skew import HotKeys
from patronlens.operators.timeline import time_block
from patronlens.sources.batch_tables import KeyedTable
from patronlens.streaming.event_log import EventLog
from patronlens.streaming.sinks import start_foreach_batch
from patronlens.workspace import materialize

MILESTONES = (1_000, 10_000, 100_000)

_CUSTOMER_KEYS = ["customer_id"]


def milestones_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `start_spend_milestones`."""
    schema = "customer_id bigint, milestone int, reached_at timestamp_ntz, amount_spent double"
    return KeyedTable(spark, location, schema, ["customer_id", "milestone"])


def start_spend_milestones(
    purchases: DataFrame,
    location: str,
    interval: str | None = None,
    milestones: Sequence[int] = MILESTONES,
) -> StreamingQuery:
    """Maintain one row per customer and milestone reached, with its time and cumulative spend."""
    if min(milestones) <= 0:
        raise ValueError("Milestones must be above 0.")
    spark = purchases.sparkSession
    table = milestones_table(spark, location)
    ledger = EventLog(spark, f"{location}/ledger", f"amount {MONEY}")
    balances = KeyedTable(
        spark,
        f"{location}/balances",
        f"customer_id bigint, amount {MONEY}",
        _CUSTOMER_KEYS,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = ledger.append(_aggregate_by_timestamp(batch_df), batch_id)
        _add_to_balances(balances, new_events, batch_id)
        if table.is_new():
            table.upsert(_find_reached_milestones(new_events, milestones), batch_id)
            return
        start_times = Lookup.of(
            new_events.groupBy(_CUSTOMER_KEYS).agg(F.min("occurred_at").alias("start"))
        )
        spend = _compute_spend_since(
            start_times,
            ledger.since(new_events),
            balances.read_for(new_events, _CUSTOMER_KEYS),
        )
        existing_df = start_times.join_onto(
            table.read_for(new_events, _CUSTOMER_KEYS), _CUSTOMER_KEYS
        )
        is_unaffected = col("reached_at") < col("start")
        recomputed_df = _find_reached_milestones(spend, milestones)
        updates_df = recomputed_df.join(
            existing_df.filter(is_unaffected), table.key, "left_anti"
        )
        table.upsert(updates_df, batch_id, removed=existing_df.filter(~is_unaffected))

    line_items = purchases.select(
        "customer_id",
        col("invoice_date").alias("occurred_at"),
        line_amount().alias("amount"),
    )
    return start_foreach_batch(line_items.dropna(), table, write_batch, interval)


def _aggregate_by_timestamp(line_items: DataFrame) -> DataFrame:
    return line_items.groupBy("customer_id", "occurred_at").agg(
        F.sum("amount").alias("amount")
    )


def _add_to_balances(
    balances: KeyedTable, new_events: DataFrame, batch_id: int
) -> None:
    deltas = new_events.groupBy(_CUSTOMER_KEYS).agg(F.sum("amount").alias("added"))
    joined_df = deltas.join(
        balances.read_for(new_events, _CUSTOMER_KEYS), _CUSTOMER_KEYS, "left"
    )
    balances.upsert(
        joined_df.withColumn("amount", zeroifnull("amount") + col("added")), batch_id
    )


def _compute_spend_since(
    start_times: Lookup, history: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return each customer's spend per timestamp from `start` on, plus an opening balance row."""
    recent_events = start_times.join_onto(history, _CUSTOMER_KEYS).filter(
        col("occurred_at") >= col("start")
    )
    reversals = recent_events.drop("occurred_at").withColumn("amount", -col("amount"))
    opening_entries = (
        start_times.join_onto(balances, _CUSTOMER_KEYS)
        .unionByName(reversals)
        .withColumn("occurred_at", col("start") - timedelta.resolution)
    )
    return materialize(
        _aggregate_by_timestamp(opening_entries.unionByName(recent_events))
    )


def _find_reached_milestones(spend: DataFrame, milestones: Sequence[int]) -> DataFrame:
    """Find when each milestone is first reached, given one `amount` per customer and timestamp."""
    block = time_block(col("occurred_at"), HotKeys.of(spend, _CUSTOMER_KEYS))
    running_totals = with_running_aggregates(
        spend, ["amount"], keys=_CUSTOMER_KEYS, order=["occurred_at"], block=block
    )
    total = col("running_amount")
    milestone = col("milestone")
    return (
        running_totals.withColumn("milestone", explode(lit(list(milestones))))
        .filter((total >= milestone) & (total - col("amount") < milestone))
        .groupBy("customer_id", "milestone")
        .agg(
            F.min("occurred_at").alias("reached_at"),
            min_by(total, "occurred_at").alias("amount_spent"),
        )
    )
