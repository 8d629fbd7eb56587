"""Shared helpers and constants for plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics.classification import classify_reviews
from patronlens.functions.numbers import as_double
from patronlens.sources.catalog import create_namespace
from patronlens.sources.dataset import Dataset
from patronlens.workspace import get_checkpoint_dir, generate_unique_name

# Fixed run timestamp for the metric, so that plan results are reproducible.
RUN_TIMESTAMP = datetime(2022, 2, 2, tzinfo=UTC)


def load_purchases_and_reviews(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the purchase lines and the reviews classified using the default keyword."""
    return dataset.purchases(), classify_reviews(dataset.reviews())


def make_scratch_table_name(spark: SparkSession, name: str) -> str:
    """`name` within a new namespace whose files lie in the shared folder."""
    namespace = generate_unique_name("patronlens")
    create_namespace(spark, namespace, f"{get_checkpoint_dir(spark)}/{namespace}")
    return f"{namespace}.{name}"


def with_price_as_double(purchases_df: DataFrame) -> DataFrame:
    """Cast the exact `unit_price` to double for final output."""
    return purchases_df.withColumn("unit_price", as_double("unit_price"))
