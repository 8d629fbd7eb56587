"""Impact analysis for duplicate loads, resent uploads and edited reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from patronlens.analytics.activity import (
    customer_events,
    customer_totals,
    snapshot_diff,
)
from patronlens.analytics.classification import classify_reviews
from patronlens.functions.text import digest
from patronlens.operators.skew import salted_join
from patronlens.workspace import materialize


def review_version() -> Column:
    """Return a sort key for a review's deliveries; the maximum is the latest version."""
    return struct("delivery_date", "review_str", "cid")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review."""
    latest = reviews.groupBy("review_id").agg(F.max(review_version()).alias("version"))
    return latest.select("review_id", "version.*")


def deduplication_impact(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each customer's measures before and after deduplicating purchases and reviews.

    The `old_` measures include all rows. The `new_` measures use distinct purchase lines and the
    latest version of each review. Unaffected customers are omitted.
    """
    raw_events = customer_events(purchases, classify_reviews(reviews))
    latest_reviews = classify_reviews(get_latest_reviews(reviews))
    deduplicated_events = customer_events(
        purchases.distinct(), latest_reviews, "delivery_date"
    )
    return snapshot_diff(
        customer_totals(raw_events), customer_totals(deduplicated_events)
    )


def review_edits(classified: DataFrame) -> DataFrame:
    """Find reviews with multiple versions and flag whether the label or `cid` changed.

    Versions are compared by hash to avoid shuffling the review text.
    """
    versions = classified.groupBy(
        "review_id", "cid", "positive_review", digest(col("review_str"))
    ).agg(count("*").alias("deliveries"), F.min("delivery_date").alias("arrived"))

    def has_changed(column: str) -> Column:
        # Wrap in a struct so that min and max do not skip nulls.
        return F.min(struct(column)) != F.max(struct(column))

    return (
        versions.groupBy("review_id")
        .agg(
            count("*").alias("version_count"),
            F.sum("deliveries").alias("delivery_count"),
            F.min("arrived").alias("first_delivered"),
            F.max("arrived").alias("last_edited"),
            has_changed("positive_review").alias("label_changed"),
            has_changed("cid").alias("cid_changed"),
        )
        .filter(col("version_count") > 1)
    )


def upload_overlaps(records: DataFrame) -> DataFrame:
    """Count each file's resent records by the file they first appeared in, in file name order.

    Each record is attributed only to its `first_file`, which avoids pairwise file comparisons.
    """
    text_digest = digest(col("record_text")).alias("digest")
    digest_counts = materialize(records.groupBy("file_name", text_digest).count())
    first_files = digest_counts.groupBy("digest").agg(
        F.min("file_name").alias("first_file")
    )
    record_counts = digest_counts.groupBy("file_name").agg(
        F.sum("count").alias("record_count")
    )
    return (
        salted_join(digest_counts, first_files, ["digest"])
        .filter(col("first_file") != col("file_name"))
        .groupBy("file_name", "first_file")
        .agg(F.sum("count").alias("resent_count"))
        .join(record_counts, "file_name")
        .withColumn("resent_share", col("resent_count") / col("record_count"))
    )
