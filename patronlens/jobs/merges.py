"""Incrementally update stored tables by merging one batch at a time.

Each merge reads only its batch and the target table, and writes only the changed rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from patronlens.analytics.activity import customer_events, customer_totals
from patronlens.analytics.classification import classify_reviews
from patronlens.analytics.metric import MEASURES
from patronlens.analytics.resends import review_version
from patronlens.functions.money import MONEY
from patronlens.functions.text import digest
from patronlens.operators.running import with_running_aggregates
from patronlens.operators.skew import HotKeys
from patronlens.schemas import CSV_RECORDS_SCHEMA
from patronlens.sources.batch_tables import AppendTable, KeyedTable
from patronlens.sources.purchase_files import drop_headers
from patronlens.workspace import materialize, generate_unique_name

# Block size, in records of the source file, for numbering the duplicates of a hot key.
_RECORDS_PER_BLOCK = 10_000


def customer_totals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `merge_customer_totals`, which stores per-customer measures."""
    schema = f"customer_id bigint, amount_spent {MONEY}, review_count bigint, review_score bigint"
    return KeyedTable(spark, location, schema, ["customer_id"])


def merge_customer_totals(
    purchases: DataFrame, classified_reviews: DataFrame, location: str, batch: str
) -> None:
    """Add a batch of purchases and reviews to the stored totals. Idempotent per `batch` name."""
    table = customer_totals_table(purchases.sparkSession, location)
    batch_totals = customer_totals(
        customer_events(purchases, classified_reviews)
    ).alias("added")

    def merge_measure(measure: str) -> Column:
        old = col(f"stored.{measure}")
        new = col(f"added.{measure}")
        return coalesce(old + new, old, new).alias(measure)

    joined = batch_totals.join(
        table.read_for(batch_totals, table.key).alias("stored"), table.key, "left"
    )
    table.upsert(joined.select("customer_id", *map(merge_measure, MEASURES)), batch)


def latest_reviews_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `upsert_reviews`. It stores the text to break same-day ties."""
    schema = (
        "review_id bigint, cid string, positive_review int, "
        "delivery_date date, first_delivered date, review_str string"
    )
    return KeyedTable(spark, location, schema, ["review_id"])


def upsert_reviews(reviews: DataFrame, location: str) -> None:
    """Classify and upsert the latest version of each delivered review.

    Keeps the latest delivery, breaking ties by greatest text and then greatest `cid`. The upsert
    is therefore idempotent and independent of batch order.
    """
    table = latest_reviews_table(reviews.sparkSession, location)
    version = review_version()
    incoming = reviews.groupBy("review_id").agg(
        F.max(version).alias("arrived"), F.min("delivery_date").alias("first_arrived")
    )
    existing = table.read_for(incoming, table.key).select(
        "review_id", version.alias("stored"), "first_delivered"
    )
    needs_upsert = (
        col("stored").isNull()
        | (col("arrived") > col("stored"))
        | (col("first_arrived") < col("first_delivered"))
    )
    updates = (
        incoming.join(existing, "review_id", "left")
        .filter(needs_upsert)
        .withColumn("winner", greatest("arrived", "stored"))
        .withColumn("first_delivered", least("first_arrived", "first_delivered"))
        .select("review_id", "winner.*", "first_delivered")
    )
    table.upsert(classify_reviews(updates), generate_unique_name("deliveries"))


def landing_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the target table of `merge_uploads`. `occurrence` numbers records per `digest`."""
    return AppendTable(
        spark, location, f"{CSV_RECORDS_SCHEMA}, digest binary, occurrence bigint"
    )


def merge_uploads(records: DataFrame, location: str) -> None:
    """Append overlapping uploads to the landing table, deduplicating records across files.

    Duplicates within a file are legitimate, so a record's k-th occurrence is taken from the first
    file, by name, that has one, unless it is already stored. Each file must be merged in full.
    Only digests are sorted and compared; the record text is joined back at the end.
    """
    table = landing_table(records.sparkSession, location)
    position_keys = ["file_name", "record_no"]
    duplicate_keys = ["file_name", "digest"]
    digests = drop_headers(records).select(
        *position_keys, digest(col("record_text")).alias("digest")
    )
    digests = materialize(digests)
    block_id = floor(col("record_no") / _RECORDS_PER_BLOCK)
    numbered = with_running_aggregates(
        digests.withColumn("copies", lit(1)),
        ["copies"],
        keys=duplicate_keys,
        order=["record_no"],
        block=when(HotKeys.of(digests, duplicate_keys).is_hot(), block_id),
    ).withColumnRenamed("running_copies", "occurrence")

    dedup_keys = ["digest", "occurrence"]
    earliest = numbered.groupBy(dedup_keys).agg(
        F.min(struct(*position_keys)).alias("origin")
    )
    new_records = earliest.join(
        table.read_for(digests, ["digest"]), dedup_keys, "left_anti"
    )
    table.append(
        records.join(new_records.select(*dedup_keys, "origin.*"), position_keys),
        generate_unique_name("uploads"),
    )
