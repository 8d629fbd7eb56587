"""Erase inactive customers from stored tables, retaining their revenue as anonymized sales."""

import json
import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from patronlens.analytics.activity import with_customer_id
from patronlens.analytics.classification import classify_reviews
from patronlens.analytics.metric import user_behavior_metric
from patronlens.functions.customers import parse_customer_id
from patronlens.functions.numbers import sum_or_zero
from patronlens.operators.joins import Lookup
from patronlens.sources import catalog
from patronlens.sources.loads import recover_interrupted_insert

log = logging.getLogger(__name__)

_PENDING_ERASURE_KEY = "patronlens.erasure"


@dataclass(frozen=True)
class ErasureReport:
    """Counts of erased records. Contains no customer IDs.

    `leftovers` lists the locations of superseded data written by another run or program. This
    library never deletes those files, so the erasure is incomplete until their owner does.
    """

    customers: int
    lines: int
    reviews: int
    leftovers: list[str]


def erase_inactive_customers(
    spark: SparkSession,
    *,
    purchase_table: str,
    review_table: str,
    metric_table: str,
    cutoff: date,
    as_of: datetime | None = None,
) -> ErasureReport:
    """Erase every customer whose latest purchase line and latest review are before `cutoff`.

    Sets `customer_id` to null on their purchase lines, deletes their reviews regardless of how the
    ID is formatted, and republishes the metric. Customers with no activity date are retained.

    New versions of both tables are written before either is swapped in, and the pending swap is
    recorded in the purchase table's properties until it completes. A run that finds a pending
    erasure resumes it instead, because a partial erasure would change the last activity dates.
    """
    if catalog.table_properties(spark, purchase_table).get(_PENDING_ERASURE_KEY):
        log.warning(
            "An erasure was interrupted, and is being completed in place of a new one."
        )
    else:
        plan = _prepare_erasure(spark, purchase_table, review_table, cutoff)
        catalog.set_table_properties(
            spark, purchase_table, {_PENDING_ERASURE_KEY: json.dumps(plan)}
        )

    plan = json.loads(
        catalog.table_properties(spark, purchase_table)[_PENDING_ERASURE_KEY]
    )
    leftover_paths = []
    for table, version_path in plan["versions"].items():
        leftover_paths += catalog.switch_to_version(
            spark, table, version_path, spark.table(table).schema
        )
    classified = classify_reviews(spark.table(review_table))
    metric = user_behavior_metric(spark.table(purchase_table), classified, as_of)
    version_path = catalog.write_version(metric, metric_table)
    leftover_paths += catalog.switch_to_version(
        spark, metric_table, version_path, metric.schema
    )
    catalog.set_table_properties(spark, purchase_table, {_PENDING_ERASURE_KEY: ""})

    report = ErasureReport(**plan["counts"], leftovers=leftover_paths)
    log.info("%s", report)
    return report


def inactive_customers(
    purchases: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Return each `customer_id` last active before `cutoff`, with `lines` and `reviews` counts."""
    purchase_events = purchases.select(
        "customer_id", col("invoice_date").cast("date"), lit(True)
    )
    review_events = with_customer_id(reviews).select(
        "customer_id", "delivery_date", lit(False)
    )
    return (
        purchase_events.union(review_events)
        .toDF("customer_id", "day", "is_line")
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            count_if("is_line").alias("lines"),
            count_if(~col("is_line")).alias("reviews"),
        )
        .filter(col("customer_id").isNotNull() & (col("last_day") < cutoff))
        .drop("last_day")
    )


def _prepare_erasure(
    spark: SparkSession, purchase_table: str, review_table: str, cutoff: date
) -> dict:
    """Write new table versions if any customer is inactive, and return `counts` and `versions`."""
    purchases = spark.table(purchase_table)
    reviews = spark.table(review_table)
    inactive = Lookup.of(inactive_customers(purchases, reviews, cutoff))
    totals = inactive.rows.agg(
        *(sum_or_zero(name).alias(name) for name in ("lines", "reviews"))
    )
    plan = {
        "counts": {"customers": inactive.row_count, **totals.first().asDict()},
        "versions": {},
    }
    if inactive.row_count:
        erasure_flags = inactive.select("customer_id", lit(True).alias("is_erased"))
        anonymized_purchases = erasure_flags.join_onto(
            purchases, ["customer_id"], "left"
        ).withColumn("customer_id", when(col("is_erased").isNull(), col("customer_id")))
        reviews_with_id = reviews.withColumn("named", parse_customer_id(col("cid")))
        retained = inactive.select(col("customer_id").alias("named"))
        retained = retained.join_onto(reviews_with_id, ["named"], "left_anti")
        for table, df in (
            (review_table, retained),
            (purchase_table, anonymized_purchases),
        ):
            recover_interrupted_insert(spark, table)
            version_df = df.select(spark.table(table).columns)
            plan["versions"][table] = catalog.write_version(version_df, table)
    return plan
