"""End-to-end pipeline job, from a delivery of raw CSV files to the warehouse metric table."""

from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics.classification import DEFAULT_KEYWORD
from patronlens.jobs.metric_build import publish, stage_metric
from patronlens.jobs.purchase_load import (
    REJECTED_FILES_SCHEMA,
    export_purchases,
    load_purchase_files,
)
from patronlens.jobs.review_load import classify_review_files
from patronlens.schemas import CLASSIFIED_REVIEWS_SCHEMA, PURCHASES_SCHEMA
from patronlens.sources.loads import add_load
from patronlens.sources.purchase_table import add_purchases
from patronlens.sources.staging import stage_parquet
from patronlens.workspace import generate_unique_name


@dataclass(frozen=True)
class RefreshResult:
    """The published metric table and the purchase files that failed to load."""

    metric: DataFrame
    rejected_files: DataFrame


def refresh(
    spark: SparkSession,
    *,
    purchase_table: str,
    staging: str,
    metric_table: str,
    purchase_files: str | None = None,
    review_files: str | None = None,
    review_table: str | None = None,
    load_name: str | None = None,
    as_of: datetime | None = None,
    keyword: str = DEFAULT_KEYWORD,
    model: str | None = None,
    timestamp_format: str | None = None,
) -> RefreshResult:
    """Append a delivery to the stored purchases and labels, then rebuild and publish the metric.

    Purchase files and review files are both optional. Labels are stored in `review_table`, which
    defaults to `<purchase_table>_reviews`. Both tables may be existing regular tables.

    Loads are idempotent per delivery, identified by its source paths or by `load_name` when
    deliveries share a directory. Each run stages into a new subdirectory of `staging`. The
    warehouse table is only updated in the last step, so a failure leaves it unchanged.
    """
    run_path = f"{staging.rstrip('/')}/{generate_unique_name('run')}"
    purchases_path, reviews_path, metric_path = (
        f"{run_path}/{name}" for name in ("purchases", "reviews", "metric")
    )
    review_table = review_table or f"{purchase_table}_reviews"

    def resolve_load_name(source: str | None) -> str:
        return (
            load_name
            or f"from_{sha256((source or '').rstrip('/').encode()).hexdigest()[:16]}"
        )

    if purchase_files:
        rejected_files = load_purchase_files(
            spark,
            purchase_files,
            purchase_table,
            resolve_load_name(purchase_files),
            timestamp_format,
        )
    else:
        rejected_files = spark.createDataFrame([], REJECTED_FILES_SCHEMA)
        add_purchases(spark.createDataFrame([], PURCHASES_SCHEMA), purchase_table)
    if review_files:
        labels = classify_review_files(spark, review_files, keyword, model)
        add_load(
            labels,
            review_table,
            CLASSIFIED_REVIEWS_SCHEMA,
            resolve_load_name(review_files),
        )
    else:
        add_load(
            spark.createDataFrame([], CLASSIFIED_REVIEWS_SCHEMA),
            review_table,
            CLASSIFIED_REVIEWS_SCHEMA,
        )

    export_purchases(spark, purchase_table, purchases_path)
    stage_parquet(
        spark.table(review_table).select("cid", "positive_review"), reviews_path
    )
    stage_metric(spark, purchases_path, reviews_path, metric_path, as_of)
    return RefreshResult(publish(spark, metric_path, metric_table), rejected_files)
