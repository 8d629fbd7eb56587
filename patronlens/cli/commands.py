"""Registry mapping each CLI command to its job and arguments."""

from collections.abc import Callable
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronlens import schemas
from patronlens.analytics.classification import classify_reviews
from patronlens.jobs import merges, metric_build, purchase_load, review_load
from patronlens.jobs.erasure import erase_inactive_customers
from patronlens.jobs.refresh import refresh
from patronlens.jobs.star_schema import SalesStar
from patronlens.models.sentiment import train_sentiment_model
from patronlens.plans import get_all_plans
from patronlens.streaming import (
    ingest,
    milestones,
    review_links,
    sessions,
    sources,
    totals,
)


class Command(NamedTuple):
    """A CLI command whose `job` takes a SparkSession plus keyword arguments.

    `arguments` is a space-separated list of argument names. `rejected_files` extracts the files
    that failed to load from the job's result.
    """

    job: Callable[..., Any]
    arguments: str
    rejected_files: Callable[[Any], DataFrame] | None = None


def _run_plan(
    spark: SparkSession, plan: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined plan on a directory of tables, and show or write the result."""
    result = get_all_plans()[plan](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _load_deliveries(
    spark: SparkSession, reviews: str, table: str, **days: date
) -> None:
    """Classify reviews in a delivery date range and load them into a table partitioned by day."""
    review_load.load_deliveries(_read_reviews(spark, reviews), table, **days)


def _upsert_reviews(spark: SparkSession, reviews: str, location: str) -> None:
    """Upsert delivered reviews, keeping the latest version of each review."""
    merges.upsert_reviews(_read_reviews(spark, reviews), location)


def _merge_totals(
    spark: SparkSession, purchases: str, reviews: str, **target: str
) -> None:
    """Idempotently merge a named batch of purchases and reviews into the stored customer totals."""
    lines = spark.read.schema(schemas.PURCHASES_SCHEMA).parquet(purchases)
    merges.merge_customer_totals(
        lines, classify_reviews(_read_reviews(spark, reviews)), **target
    )


def _load_star(spark: SparkSession, purchases: str, location: str, batch: str) -> None:
    """Idempotently load a named purchase batch into the daily sales fact and dimension tables."""
    SalesStar(spark, location).load(
        spark.read.schema(schemas.PURCHASES_SCHEMA).parquet(purchases), batch
    )


def _train_sentiment(spark: SparkSession, judged_reviews: str, model: str) -> None:
    """Train a sentiment model on hand-labeled reviews, save it and report its holdout accuracy."""
    train_sentiment_model(
        spark.read.schema(schemas.LABELED_REVIEWS_SCHEMA).parquet(judged_reviews), model
    )


def _read_reviews(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.REVIEWS_SCHEMA).parquet(location)


# Maps each input directory argument to the function that reads it as a stream.
_STREAM_INPUTS = {
    "purchases": sources.stream_purchases,
    "reviews": lambda *args: classify_reviews(sources.stream_reviews(*args)),
    "purchase_files": sources.stream_csv_records,
    "review_files": sources.stream_csv_files,
}


def _build_streaming_command(start_query: Callable, arguments: str) -> Command:
    inputs = [name for name in arguments.split() if name in _STREAM_INPUTS]

    def job(spark: SparkSession, max_files: int | None = None, **options: str) -> None:
        streams = [
            _STREAM_INPUTS[name](spark, options.pop(name), max_files) for name in inputs
        ]
        start_query(*streams, **options).awaitTermination()

    job.__doc__ = start_query.__doc__
    return Command(job, f"{arguments} --interval --max-files")


def _identity(rejected_files: DataFrame) -> DataFrame:
    return rejected_files


COMMANDS = {
    "refresh": Command(
        refresh,
        "--purchase-files --review-files --purchase-table --staging --metric-table --as-of "
        "--review-table --load-name --keyword --model --timestamp-format",
        lambda result: result.rejected_files,
    ),
    "load-purchases": Command(
        purchase_load.load_purchase_files,
        "source table --load-name --timestamp-format --in-parts",
        _identity,
    ),
    "load-database": Command(
        purchase_load.load_files_into_database,
        "source database table --timestamp-format",
        _identity,
    ),
    "load-with-quarantine": Command(
        purchase_load.load_with_quarantine,
        "source table quarantine --load-name --timestamp-format",
    ),
    "export-purchases": Command(
        purchase_load.export_purchases, "table staging --append"
    ),
    "export-database": Command(
        purchase_load.export_database, "database table staging --append"
    ),
    "ingest-reviews": Command(
        review_load.ingest_review_files, "source target --append"
    ),
    "classify-reviews": Command(
        review_load.stage_classified_reviews,
        "source staging --keyword --model --append",
    ),
    "build-metric": Command(
        metric_build.stage_metric, "staged_purchases staged_reviews staging --as-of"
    ),
    "publish": Command(metric_build.publish, "staging table"),
    "erase-inactive": Command(
        erase_inactive_customers,
        "purchase_table review_table metric_table cutoff --as-of",
    ),
    "load-star": Command(_load_star, "purchases location batch"),
    "load-deliveries": Command(_load_deliveries, "reviews table --start --end"),
    "upsert-reviews": Command(_upsert_reviews, "reviews location"),
    "merge-totals": Command(_merge_totals, "purchases reviews location batch"),
    "train-sentiment": Command(_train_sentiment, "judged_reviews model"),
    "stream-labels": _build_streaming_command(
        ingest.start_review_classification, "review_files location"
    ),
    "stream-load": _build_streaming_command(
        ingest.start_purchase_load, "purchase_files location quarantine"
    ),
    "stream-versions": _build_streaming_command(
        ingest.start_resend_filter, "reviews location"
    ),
    "stream-metric": _build_streaming_command(
        totals.start_behavior_metric, "purchases reviews location"
    ),
    "stream-revenue": _build_streaming_command(
        totals.start_daily_revenue, "purchases location"
    ),
    "stream-sentiment": _build_streaming_command(
        totals.start_sentiment_windows, "reviews location"
    ),
    "stream-links": _build_streaming_command(
        review_links.start_review_links, "purchases reviews location"
    ),
    "stream-sessions": _build_streaming_command(
        sessions.start_customer_sessions, "purchases reviews location"
    ),
    "stream-milestones": _build_streaming_command(
        milestones.start_spend_milestones, "purchases location"
    ),
    "run": Command(_run_plan, "plan data_dir --output"),
}
