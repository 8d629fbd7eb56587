"""Plans for ingesting, staging and exporting purchases and reviews."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.jobs import purchase_load, review_load
from patronlens.operators.execution import ensure_scan_parallelism
from patronlens.plans.common import make_scratch_table_name, with_price_as_double
from patronlens.plans.sql_parts import (
    POSITIVE_REVIEW_EXPR,
    PURCHASE_COLUMNS,
    PURCHASE_RECORDS_CTE,
    VENDOR_REVIEWS_CTE,
)
from patronlens.sources import database
from patronlens.sources.dataset import Dataset
from patronlens.sources.purchase_files import (
    read_purchase_records,
    scan_purchase_records,
)
from patronlens.sources.purchase_table import add_purchases, read_purchase_table
from patronlens.sources.staging import stage_parquet
from patronlens.workspace import new_folder, generate_unique_name

DATABASE_URL_SETTING = "spark.patronlens.databaseUrl"


def purchase_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load and return the purchase table, accepting or rejecting each upload as a whole."""
    dataset = Dataset(spark, data_dir)
    table = make_scratch_table_name(spark, "user_purchase")
    add_purchases(dataset.purchases(), table)
    purchase_load.load_purchase_files(spark, dataset.location("purchase_csv"), table)
    return with_price_as_double(read_purchase_table(spark, table))


PURCHASE_BULK_LOAD_SQL = f"""
WITH {PURCHASE_RECORDS_CTE}
SELECT {PURCHASE_COLUMNS} FROM user_purchase
UNION ALL
SELECT {PURCHASE_COLUMNS} FROM accepted_records
"""


def rejected_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bulk load and return each rejected file with its first validation error."""
    records = read_purchase_records(
        spark, Dataset(spark, data_dir).location("purchase_csv")
    )
    _, rejected = purchase_load.split_valid_files(records)
    return rejected


REJECTED_PURCHASE_FILES_SQL = f"""
WITH {PURCHASE_RECORDS_CTE}
SELECT file_name, count(*) AS bad_records, min(record_no) AS first_bad_record,
       first(reason ORDER BY record_no, reason) AS first_reason
FROM checked_records WHERE reason IS NOT NULL GROUP BY ALL
"""


def purchase_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid purchase records and return the quarantined ones with rejection reasons."""
    return purchase_load.load_with_quarantine(
        spark,
        source=Dataset(spark, data_dir).location("purchase_csv"),
        table=make_scratch_table_name(spark, "user_purchase"),
        quarantine=new_folder(spark, "quarantine"),
    )


PURCHASE_LOAD_QUARANTINE_SQL = f"""
WITH {PURCHASE_RECORDS_CTE}
SELECT record_id, file_name, record_no, record_text, reason
FROM checked_records WHERE reason IS NOT NULL
"""


def purchase_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded purchase records, setting unparseable fields to null."""
    records = read_purchase_records(
        spark, Dataset(spark, data_dir).location("purchase_csv")
    )
    return with_price_as_double(scan_purchase_records(records))


PURCHASE_CSV_SCAN_SQL = f"""
WITH {PURCHASE_RECORDS_CTE}
SELECT nullif(invoice_number, '') AS invoice_number, nullif(stock_code, '') AS stock_code,
       nullif(detail, '') AS detail, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
       customer_id, nullif(country, '') AS country
FROM typed_records WHERE record_text <> ''
"""


def purchase_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchase table to CSV and read it back."""
    table = make_scratch_table_name(spark, "user_purchase")
    spark.catalog.createTable(
        table, Dataset(spark, data_dir).location("user_purchase"), "parquet"
    )
    exported = purchase_load.export_purchases(
        spark, table, new_folder(spark, "purchases")
    )
    return with_price_as_double(exported)


PURCHASE_CSV_EXPORT_SQL = f"SELECT {PURCHASE_COLUMNS} FROM user_purchase"


def purchase_database_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases to a relational database and read them back.

    On a cluster, set `spark.patronlens.databaseUrl` to a database reachable from all executors.
    If it is unset, an embedded database is used.
    """
    purchases = ensure_scan_parallelism(Dataset(spark, data_dir).purchases())
    table = f"{generate_unique_name('patronlens')}.user_purchase"

    def run_round_trip(target_db: database.Database) -> DataFrame:
        database.append_purchases(purchases, target_db, table)
        return with_price_as_double(database.extract_purchases(spark, target_db, table))

    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return run_round_trip(database.Database(url))
    with database.embedded_database(
        spark, new_folder(spark, "database")
    ) as embedded_db:
        return stage_parquet(run_round_trip(embedded_db), new_folder(spark, "extract"))


PURCHASE_DATABASE_TRANSFER_SQL = PURCHASE_CSV_EXPORT_SQL


def review_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor's CSV files into the raw review table, preserving the review text."""
    source = Dataset(spark, data_dir).location("review_csv")
    return review_load.ingest_review_files(
        spark, source, new_folder(spark, "raw_reviews")
    )


REVIEW_CSV_INGEST_SQL = f"WITH {VENDOR_REVIEWS_CTE} SELECT * FROM vendor_reviews"


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the reviews in the vendor's files and stage the labels."""
    source = Dataset(spark, data_dir).location("review_csv")
    return review_load.stage_classified_reviews(
        spark, source, new_folder(spark, "classified")
    )


CLASSIFY_REVIEWS_SQL = f"""
WITH {VENDOR_REVIEWS_CTE}
SELECT cid, {POSITIVE_REVIEW_EXPR} AS positive_review FROM vendor_reviews
"""
