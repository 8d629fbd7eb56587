"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, trunc


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval since 1970-01-01 00:00:00, without time zone conversion."""
    return timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval_to_seconds(interval: Column) -> Column:
    """Return the number of whole seconds in an interval."""
    return interval.cast("bigint")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counted from 0001-01-01."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return call_function("div", elapsed, lit(duration))
