"""Validate and classify records as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from patronlens.analytics.classification import classify_reviews
from patronlens.functions.text import digest
from patronlens.schemas import CSV_RECORDS_SCHEMA, PURCHASES_SCHEMA
from patronlens.sources.batch_tables import AppendTable
from patronlens.sources.purchase_files import validate_purchase_records
from patronlens.streaming.sinks import start_foreach_batch
from patronlens.streaming.sources import read_batch_records, read_batch_reviews


def review_labels_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the target table of `start_review_classification`."""
    schema = "file_name string, delivery_date date, cid string, positive_review int"
    return AppendTable(spark, location, schema)


def start_review_classification(
    files: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Classify the reviews in each incoming vendor file and append them exactly once."""
    table = review_labels_table(files.sparkSession, location)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(classify_reviews(read_batch_reviews(batch_df)), batch_id)

    return start_foreach_batch(files, table, write_batch, interval)


def loaded_purchases_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the typed target table of `start_purchase_load`, including lineage columns."""
    lineage_ddl = "record_id bigint, file_name string, record_no bigint"
    return AppendTable(spark, location, f"{lineage_ddl}, {PURCHASES_SCHEMA.toDDL()}")


def quarantine_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the table of records rejected by `start_purchase_load`, each with its `reason`."""
    return AppendTable(spark, location, f"{CSV_RECORDS_SCHEMA}, reason string")


def start_purchase_load(
    records: DataFrame, location: str, quarantine: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid purchase records to the typed table and quarantine invalid ones."""
    target_table = loaded_purchases_table(records.sparkSession, location)
    rejects_table = quarantine_table(records.sparkSession, quarantine)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_purchase_records(read_batch_records(batch_df))
        rejects_table.append(validated_df.filter(col("reason").isNotNull()), batch_id)
        target_table.append(validated_df.filter(col("reason").isNull()), batch_id)

    return start_foreach_batch(records, target_table, write_batch, interval)


def review_versions_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the target table of `start_resend_filter`."""
    return AppendTable(
        spark, location, "review_id bigint, cid string, positive_review int"
    )


def start_resend_filter(
    reviews: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Classify and deduplicate reviews, appending each version once however late it is resent.

    The state store holds a digest of each version's text. Deduplication uses an aggregation to avoid
    skew: `dropDuplicates` would shuffle every copy of a frequently resent review to the same task.
    """
    table = review_versions_table(reviews.sparkSession, location)
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped_df = classify_reviews(reviews).withColumn(
        "batch_time", current_timestamp()
    )
    versions = timestamped_df.groupBy(
        "review_id", "cid", "positive_review", digest(col("review_str")).alias("digest")
    ).agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    return start_foreach_batch(versions.filter("is_new"), table, table.append, interval)
