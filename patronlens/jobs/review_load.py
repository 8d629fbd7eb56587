"""Ingest and classify vendor reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from patronlens.analytics.classification import (
    DEFAULT_KEYWORD,
    classify_reviews,
    mentions_keyword,
)
from patronlens.models.sentiment import SentimentModel
from patronlens.operators.execution import get_shuffle_partitions
from patronlens.sources.catalog import PartitionedTable
from patronlens.sources.filesystem import iter_matching_paths
from patronlens.sources.review_files import read_review_files
from patronlens.sources.staging import stage_parquet
from patronlens.workspace import materialize


def ingest_review_files(
    spark: SparkSession, source: str, target: str, append: bool = False
) -> DataFrame:
    """Store the reviews at `source` with their raw text, so they can be reclassified."""
    return stage_parquet(read_review_files(spark, source), target, append)


def classify_review_files(
    spark: SparkSession,
    source: str,
    keyword: str = DEFAULT_KEYWORD,
    model: str | None = None,
) -> DataFrame:
    """Classify the reviews at `source` by `keyword`, and return `cid` and `positive_review`.

    If `model` is given, the sentiment model saved at that path is used instead.
    """
    reviews = read_review_files(spark, source)
    if model:
        classified = SentimentModel.load(model).score(reviews)
    else:
        classified = classify_reviews(reviews, mentions_keyword(keyword))
    return classified.select("cid", "positive_review")


def stage_classified_reviews(
    spark: SparkSession,
    source: str,
    staging: str,
    keyword: str = DEFAULT_KEYWORD,
    model: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Classify the reviews at `source` by `keyword` or a saved `model`, and stage the labels."""
    return stage_parquet(
        classify_review_files(spark, source, keyword, model), staging, append
    )


def load_deliveries(
    reviews: DataFrame, table: str, start: date = date.min, end: date = date.max
) -> None:
    """Classify reviews delivered from `start` through `end` and overwrite those date partitions.

    `table` is partitioned by delivery date and created if missing. Partitions outside the range
    are untouched, so any range can be rerun or backfilled. Each partition is replaced atomically,
    even if the run is interrupted.
    """
    spark = reviews.sparkSession
    reviews_in_range = reviews.filter(
        col("delivery_date").between(str(start), str(end))
    )
    classified = materialize(
        classify_reviews(reviews_in_range).select(
            "review_id", "cid", "positive_review", "delivery_date"
        )
    )
    target_table = PartitionedTable.create_if_missing(
        spark, table, classified.schema.toNullable().toDDL(), "delivery_date"
    )
    output_path = target_table.new_folder()
    # Range partitioning writes one file for a typical day and splits a skewed day across tasks.
    numbered = classified.withColumn("row_no", monotonically_increasing_id())
    repartitioned = numbered.repartitionByRange(
        get_shuffle_partitions(reviews), "delivery_date", "row_no"
    )
    repartitioned.drop("row_no").write.partitionBy("delivery_date").parquet(output_path)

    partition_paths = {
        path.rpartition("=")[2]: path
        for path in iter_matching_paths(spark, f"{output_path}/*=*")
    }
    target_table.attach(partition_paths)
    days_in_range = (
        day
        for day in target_table.partition_values()
        if start <= date.fromisoformat(day) <= end
    )
    target_table.detach([day for day in days_in_range if day not in partition_paths])


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Read the table written by `load_deliveries`."""
    return spark.table(table).select(
        "delivery_date", "review_id", "cid", "positive_review"
    )
