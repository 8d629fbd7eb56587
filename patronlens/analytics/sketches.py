"""Approximate aggregations using bounded-size sketches that are built per task and then merged.

Sketches are merged in two stages. A single-stage merge would send every scan task's sketch for a
month or country to one task, which adds up to many gigabytes on a large table.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from patronlens.analytics.activity import dated_events
from patronlens.analytics.vocabulary import review_tokens
from patronlens.functions.money import is_sale, line_amount
from patronlens.functions.numbers import as_double
from patronlens.functions.times import month_start
from patronlens.operators.word_lists import filter_stop_words

# 2**14 registers or samples give a standard error of about 0.8%.
_SKETCH_SIZE_LOG2 = 14
# Keeps the normalized rank error within 0.0007 at 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096
# The error in a term count is at most 3.5 / _TRACKED_TERMS of the month's token count.
_TRACKED_TERMS = 10_000
_SKETCHES_PER_MERGE = 512


def daily_customer_sketches(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of customers per `activity_date`, at most a few KB each."""
    activity_date = col("occurred_at").cast("date").alias("activity_date")
    return (
        _group_for_partial_merge(dated_events(purchases, classified), activity_date)
        .agg(hll_sketch_agg("customer_id", _SKETCH_SIZE_LOG2).alias("sketch"))
        .groupBy("activity_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate `active_<n>d`, the distinct customers in the n days ending on each sketch's date."""
    age = col("age")
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )

    def estimate_active_customers(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return (
        exploded_sketches.groupBy(date_add("activity_date", age).alias("activity_date"))
        .agg(
            *map(estimate_active_customers, window_days),
            bool_or(age == 0).alias("is_sketched"),
        )
        .filter("is_sketched")
        .drop("is_sketched")
    )


def buyer_reviewer_overlap(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Estimate monthly distinct buyers, reviewers and their intersection using theta sketches."""

    def build_customer_sketch(measure: str) -> Column:
        customer_id = when(col(measure).isNotNull(), col("customer_id"))
        return theta_sketch_agg(customer_id, _SKETCH_SIZE_LOG2)

    buyer_count = theta_sketch_estimate("buyers")
    reviewer_count = theta_sketch_estimate("reviewers")
    overlap_count = theta_sketch_estimate(theta_intersection("buyers", "reviewers"))
    month = month_start(col("occurred_at")).alias("month_start")
    return (
        _group_for_partial_merge(
            dated_events(purchases.filter(is_sale()), classified), month
        )
        .agg(
            build_customer_sketch("line_count").alias("buyers"),
            build_customer_sketch("review_count").alias("reviewers"),
        )
        .groupBy("month_start")
        .agg(
            *(
                theta_union_agg(c, _SKETCH_SIZE_LOG2).alias(c)
                for c in ("buyers", "reviewers")
            )
        )
        .select(
            "month_start",
            buyer_count.alias("buyer_count"),
            reviewer_count.alias("reviewer_count"),
            least(overlap_count, buyer_count, reviewer_count).alias("both_count"),
        )
    )


def spend_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the count and approximate percentiles (`p<n>`) of non-null line amounts by country."""
    amounts = purchases.select("country", as_double(line_amount()).alias("amount"))
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    return (
        _group_for_partial_merge(amounts.filter(col("amount").isNotNull()), "country")
        .agg(kll_sketch_agg_double("amount", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("country")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "country",
            kll_sketch_get_n_double("sketch").alias("line_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_terms(
    reviews: DataFrame, stop_words: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find tokens making up at least `min_share` of a delivery month's tokens, ignoring stop words.

    Counts are approximate, so the threshold is set 10% below `min_share`. No qualifying token is
    missed and none below 0.8 * `min_share` is returned, provided `min_share` is at least 0.0035.
    """
    threshold = 0.9 * min_share
    tokens = reviews.select(
        month_start(col("delivery_date")).alias("month_start"),
        explode(review_tokens()).alias("token"),
    )
    sketch = expr(f"approx_top_k_accumulate(token, {_TRACKED_TERMS})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_TRACKED_TERMS})"
    top_terms = expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {ceil(1 / (0.8 * min_share))})"
    )
    return (
        _group_for_partial_merge(
            filter_stop_words(tokens, stop_words, "token"), "month_start"
        )
        .agg(count("*").alias("token_count"), sketch.alias("sketch"))
        .groupBy("month_start")
        .agg(F.sum("token_count").alias("token_count"), top_terms.alias("leaders"))
        .select(
            "month_start",
            "token_count",
            inline("leaders").alias("token", "occurrences"),
        )
        .filter(col("occurrences") >= threshold * col("token_count"))
        .drop("token_count")
    )


def _group_for_partial_merge(rows: DataFrame, key: Column | str) -> GroupedData:
    """Group by `key` and partition ID bucket to limit the number of sketches merged per group."""
    task_batch = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    return rows.withColumn("task_batch", task_batch).groupBy(key, "task_batch")
