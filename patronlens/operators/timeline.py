"""As-of and range joins that avoid a per-key cross product of rows and events.

Both operators reduce their inputs to distinct timestamps, union these into one timeline per key
and derive the result from a running aggregate. The cost is linear in the row count, and hot keys
are split into hourly blocks processed in separate tasks. The events are read once. The rows are
read twice: to extract their timestamps and to join the results back.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when, zeroifnull

from patronlens.functions.times import period_number
from patronlens.operators.running import with_running_aggregates
from patronlens.operators.skew import HotKeys
from patronlens.workspace import materialize

_BLOCK_LENGTH = timedelta(hours=1)


def with_latest_event(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    details: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct column `name` with the key's latest event as of each row's time, or null.

    Events at exactly the row's time are included. The struct contains `event_time` and the
    `details` columns. Timestamp ties are broken by the greatest `details`, compared in order with
    nulls lowest. Null keys and timestamps never match.
    """
    event_times_df = _select_key_timestamps(
        events, keys, event_time, struct(event_time, *details).alias(name)
    )
    timestamps_df = event_times_df.unionByName(
        _select_key_timestamps(rows, keys, row_time), allowMissingColumns=True
    )
    is_probe = col(name).isNull().alias("_asked")
    timeline_df = materialize(
        timestamps_df.groupBy(*keys, "_at", is_probe).agg(
            F.max(name).alias(name), _row_count()
        )
    )
    hot_keys = HotKeys.of(timeline_df, keys, "_rows")
    running_df = with_running_aggregates(
        timeline_df,
        [name],
        keys=keys,
        order=["_at", "_asked"],
        block=time_block(col("_at"), hot_keys),
        combine=F.max,
    ).filter("_asked")
    latest_df = running_df.select(
        *keys, col("_at").alias(row_time), col(f"running_{name}").alias(name)
    )
    probes_df = timeline_df.filter("_asked").withColumnRenamed("_at", row_time)
    return _join_timestamp_results(rows, latest_df, probes_df, hot_keys, row_time)


def with_range_totals(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    totals: Mapping[str, tuple[str, timedelta, timedelta]],
) -> DataFrame:
    """Add sums of the key's events within time ranges relative to each row.

    `totals` maps each output column to (value, start, end): the event column to sum and the
    half-open range [start, end), as offsets from the row's time. Empty ranges sum to 0, and rows
    with a null key or timestamp get null. Each sum is the difference of two running totals, so the
    values should be integers or decimals.
    """
    value_cols = sorted({value_col for value_col, _, _ in totals.values()})
    offsets = sorted(
        {offset for _, start, end in totals.values() for offset in (start, end)}
    )
    probes_df = _select_key_timestamps(
        rows, keys, row_time, explode(lit(offsets)).alias("_edge")
    )
    timestamps_df = _select_key_timestamps(
        events, keys, event_time, *value_cols
    ).unionByName(
        probes_df.withColumn("_at", col("_at") + col("_edge")), allowMissingColumns=True
    )
    timeline_df = materialize(
        timestamps_df.groupBy(*keys, "_at", "_edge").agg(
            *(F.sum(value_col).alias(value_col) for value_col in value_cols),
            _row_count(),
        )
    ).withColumn("_happened", col("_edge").isNull())
    hot_keys = HotKeys.of(timeline_df, keys, "_rows")
    running_df = with_running_aggregates(
        timeline_df,
        value_cols,
        keys=keys,
        order=["_at", "_happened"],
        block=time_block(col("_at"), hot_keys),
    ).filter(~col("_happened"))

    def get_total_before(value_col: str, offset: timedelta) -> Column:
        return zeroifnull(
            F.max(when(col("_edge") == offset, col(f"running_{value_col}")))
        )

    totals_df = running_df.groupBy(
        *keys, (col("_at") - col("_edge")).alias(row_time)
    ).agg(
        *(
            (
                get_total_before(value_col, end) - get_total_before(value_col, start)
            ).alias(name)
            for name, (value_col, start, end) in totals.items()
        )
    )
    probes_df = timeline_df.filter(col("_edge") == offsets[0]).withColumn(
        row_time, col("_at") - offsets[0]
    )
    return _join_timestamp_results(rows, totals_df, probes_df, hot_keys, row_time)


def time_block(time: Column, hot_keys: HotKeys) -> Column:
    """Return a block ID for `with_running_aggregates`: hourly for hot keys, null otherwise."""
    return when(hot_keys.is_hot(), period_number(time, _BLOCK_LENGTH))


def _select_key_timestamps(
    df: DataFrame, keys: Sequence[str], time: str, *extra_cols: Column | str
) -> DataFrame:
    return df.dropna(subset=[*keys, time]).select(
        *keys, col(time).alias("_at"), *extra_cols
    )


def _row_count() -> Column:
    return count("*").alias("_rows")


def _join_timestamp_results(
    rows: DataFrame,
    results_df: DataFrame,
    probes_df: DataFrame,
    hot_keys: HotKeys,
    time: str,
) -> DataFrame:
    """Left join the results to `rows` on key and timestamp. Only hot keys can skew this join."""
    join_keys = [*hot_keys.keys, time]
    if hot_keys:
        return HotKeys.of(probes_df, join_keys, "_rows").join(rows, results_df, "left")
    return rows.join(results_df, join_keys, "left")
