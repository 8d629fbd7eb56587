"""Plans for sketch-based aggregations. Results are approximate, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics import sketches
from patronlens.operators.execution import ensure_scan_parallelism
from patronlens.plans.common import load_purchases_and_reviews
from patronlens.sources.dataset import Dataset
from patronlens.sources.staging import stage_parquet
from patronlens.workspace import new_folder


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored daily sketches."""
    daily_sketches = sketches.daily_customer_sketches(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )
    return sketches.active_customers(
        stage_parquet(daily_sketches, new_folder(spark, "daily_sketches"))
    )


def approx_buyer_reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of buyers, reviewers and customers who are both."""
    return sketches.buyer_reviewer_overlap(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts by country."""
    return sketches.spend_quantiles(Dataset(spark, data_dir).purchases())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent review terms per month, with approximate counts."""
    dataset = Dataset(spark, data_dir)
    return sketches.frequent_terms(
        ensure_scan_parallelism(dataset.reviews()), dataset.stop_words()
    )
