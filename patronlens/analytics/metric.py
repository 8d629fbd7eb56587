"""The user behavior metric: spend, review count and positive review count per customer.

The metric groups reviews by the raw `cid` string and parses it only for the join. Downstream
consumers expect the side effects: there is no unique key, a reviewer with no purchases has a null
`customer_id`, and a customer with two `cid` variants has their spend duplicated across two rows.
`metric_reconciliation` quantifies these effects, and `analytics.activity` avoids them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from patronlens.functions.customers import parse_customer_id, invalid_id_salt
from patronlens.functions.money import line_amount, line_amount_float32
from patronlens.functions.numbers import as_double, sum_or_zero
from patronlens.workspace import materialize

MEASURES = ("amount_spent", "review_count", "review_score")


def spend_per_customer(purchases: DataFrame, float32: bool = False) -> DataFrame:
    """Sum `amount_spent` per `customer_id`, including the null id; null if all amounts are null."""
    amount = line_amount_float32() if float32 else line_amount()
    return purchases.groupBy("customer_id").agg(F.sum(amount).alias("amount_spent"))


def review_stats(classified: DataFrame) -> DataFrame:
    """Count total and positive reviews per raw `cid`.

    Reviews with a null `cid` contribute to their group's score but not to its count.
    """
    return classified.groupBy("cid").agg(
        count("cid").alias("review_count"),
        F.sum("positive_review").alias("review_score"),
    )


def join_spend_and_review_stats(
    spend: DataFrame, stats: DataFrame, keep_reviewer_ids: bool = False
) -> DataFrame:
    """Full outer join customer spend to review stats on the parsed `cid`.

    With `keep_reviewer_ids`, reviewers with no purchases get their parsed `cid` as `customer_id`.
    """
    cid = col("cid")
    reviewers = stats.withColumns(
        {"named": parse_customer_id(cid), "spread": invalid_id_salt(cid)}
    )
    # Avoid a literal salt, which Spark would optimize out of the shuffle key.
    buyer_salt = col("customer_id").isNull().cast("bigint")
    join_condition = (col("customer_id") == col("named")) & (
        col("spread") == buyer_salt
    )
    joined = spend.join(reviewers, join_condition, "full_outer")
    if keep_reviewer_ids:
        joined = joined.withColumn("customer_id", coalesce("customer_id", "named"))
    return joined.drop("named", "spread")


def user_behavior_metric(
    purchases: DataFrame,
    classified: DataFrame,
    as_of: datetime | None = None,
    *,
    keep_reviewer_ids: bool = False,
    float32: bool = False,
) -> DataFrame:
    """Compute the metric, setting `insert_date` to `as_of` (default: the current timestamp).

    Both sides are aggregated before the join, so high-volume customers do not skew it. `float32`
    multiplies in 32-bit floats, for comparison with figures published at that precision.
    """
    spend = spend_per_customer(purchases, float32)
    insert_date = current_timestamp() if as_of is None else lit(as_of)
    return join_spend_and_review_stats(
        spend, review_stats(classified), keep_reviewer_ids
    ).select(
        "customer_id",
        as_double("amount_spent"),
        "review_count",
        "review_score",
        insert_date.alias("insert_date"),
    )


def compare_spend_precision(purchases: DataFrame) -> DataFrame:
    """Return exact and float32 spend per customer, to help explain discrepancies between them."""
    return purchases.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        count(line_amount()).alias("priced_count"),
        as_double(F.sum(line_amount())).alias("amount_spent"),
        F.sum(line_amount_float32()).alias("amount_spent_float32"),
    )


def metric_reconciliation(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Report each measure's source total, metric total and unattributed (null customer) total.

    A positive `difference` means the metric double-counts; a negative one means it undercounts.
    """
    spend = spend_per_customer(purchases)
    stats = materialize(review_stats(classified))
    source_totals = {
        "amount_spent": spend.agg(sum_or_zero("amount_spent")).scalar(),
        "review_count": classified.agg(count("*")).scalar(),
        "review_score": stats.agg(sum_or_zero("review_score")).scalar(),
    }

    def build_totals(measure: str) -> Column:
        unattributed = when(col("customer_id").isNull(), col(measure))
        return struct(
            sum_or_zero(measure).alias("metric"),
            sum_or_zero(unattributed).alias("unattributed"),
        ).alias(measure)

    def build_report(measure: str) -> Column:
        source_total = source_totals[measure]
        totals = col(measure)
        return struct(
            lit(measure).alias("measure"),
            as_double(source_total).alias("source_total"),
            as_double(totals["metric"]).alias("metric_total"),
            as_double(totals["unattributed"]).alias("unattributed_total"),
            as_double(totals["metric"] - source_total).alias("difference"),
        )

    metric_totals = join_spend_and_review_stats(spend, stats).agg(
        *map(build_totals, MEASURES)
    )
    reports = metric_totals.select(array(*map(build_report, MEASURES)).alias("reports"))
    return reports.select(inline("reports"))
