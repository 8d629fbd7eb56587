"""Pushdown filters that limit history scans to the data relevant to a batch."""

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

_MAX_RANGES = 64


def build_pushdown_filter(
    batch_df: DataFrame,
    start: Column,
    end: Column | None,
    *,
    first_day: str,
    last_day: str
) -> Column:
    """Build a predicate on stored rows that allows data skipping with Parquet statistics.

    Each row of `batch_df` requires its `customer_id`'s history from `start` to `end`, with no upper
    bound if `end` is None. A stored row spans the dates in the `first_day` and `last_day` columns;
    Spark pushes down filters on dates but not on `timestamp_ntz`. The predicate matches every
    required row. It excludes days outside the required ranges unless there are more than
    `_MAX_RANGES` distinct start dates, in which case neighboring ranges are merged.
    """
    upper_bound = lit("9999-12-31") if end is None else end
    ranges = batch_df.groupBy(unix_date(start.cast("date"))).agg(
        F.max(unix_date(upper_bound.cast("date"))),
        F.min("customer_id"),
        F.max("customer_id"),
    )
    ranges = sorted(ranges.collect())
    chunk_size = max(ceil(len(ranges) / _MAX_RANGES), 1)

    def build_range_predicate(chunk: list) -> Column:
        start_days, end_days, min_ids, max_ids = zip(*chunk)
        return (
            (col(last_day) >= date_from_unix_date(lit(min(start_days))))
            & (col(first_day) <= date_from_unix_date(lit(max(end_days))))
            & col("customer_id").between(min(min_ids), max(max_ids))
        )

    predicates = (
        build_range_predicate(ranges[i : i + chunk_size])
        for i in range(0, len(ranges), chunk_size)
    )
    return reduce(or_, predicates, lit(False))
