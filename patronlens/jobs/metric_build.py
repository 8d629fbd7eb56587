"""Build the user behavior metric from staged inputs, and publish it to the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics.metric import user_behavior_metric
from patronlens.schemas import CLASSIFIED_REVIEWS_SCHEMA
from patronlens.sources.catalog import replace_table
from patronlens.sources.staging import (
    read_parquet_files,
    read_purchase_csv,
    stage_parquet,
)


def stage_metric(
    spark: SparkSession,
    staged_purchases: str,
    staged_reviews: str,
    staging: str,
    as_of: datetime | None = None,
    append: bool = False,
) -> DataFrame:
    """Compute the metric from exported purchases and classified reviews, and stage it as Parquet.

    Every row is timestamped with `as_of`, which defaults to the current time.
    """
    purchases = read_purchase_csv(spark, staged_purchases)
    classified = spark.read.schema(CLASSIFIED_REVIEWS_SCHEMA).parquet(staged_reviews)
    return stage_parquet(
        user_behavior_metric(purchases, classified, as_of), staging, append
    )


def publish(spark: SparkSession, staging: str, table: str) -> DataFrame:
    """Overwrite `table` with the Parquet files in `staging`, and return the table.

    The table adopts the files' schema. The table and its namespace are created if missing, and a
    failure leaves the table unchanged.
    """
    return replace_table(read_parquet_files(spark, staging), table)
