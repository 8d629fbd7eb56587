"""Load purchase uploads into the operational table, and export that table to staging."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, struct

from patronlens.operators.joins import Lookup
from patronlens.sources.batch_tables import AppendTable
from patronlens.sources.database import Database, append_purchases, extract_purchases
from patronlens.sources.purchase_files import (
    validate_purchase_records,
    parse_valid_records,
    read_purchase_records,
)
from patronlens.sources.purchase_table import add_purchases, read_purchase_table
from patronlens.sources.staging import read_purchase_csv, write_purchase_csv
from patronlens.workspace import generate_unique_name

log = logging.getLogger(__name__)

REJECTED_FILES_SCHEMA = (
    "file_name string, bad_records bigint, first_bad_record int, first_reason string"
)


def load_purchase_files(
    spark: SparkSession,
    source: str,
    table: str,
    load_name: str | None = None,
    timestamp_format: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Append the records of every valid file at `source` to `table`, creating it if missing.

    A file with any invalid record is rejected entirely. Returns the rejected files, as described
    in `split_valid_files`. Records are not deduplicated, so loading a file twice duplicates its
    rows unless both loads use the same `load_name`. If `in_parts` is true, each upload is a
    directory of part files with their own headers, and is loaded or rejected as a unit.
    """
    records = read_purchase_records(spark, source)
    if in_parts:
        records = records.withColumn(
            "file_name", regexp_extract("file_name", "^(.*)/", 1)
        )
    purchases, rejected_files = split_valid_files(records, timestamp_format)
    add_purchases(purchases, table, load_name)
    return rejected_files


def load_files_into_database(
    spark: SparkSession,
    source: str,
    database: Database,
    table: str,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Load valid purchase files into a relational database table. See `load_purchase_files`."""
    purchases, rejected_files = split_valid_files(
        read_purchase_records(spark, source), timestamp_format
    )
    append_purchases(purchases, database, table)
    return rejected_files


def split_valid_files(
    records: DataFrame, timestamp_format: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows of fully valid files, and one summary row per rejected file.

    Each summary has the `bad_records` count and the first invalid record's number and reason.
    """
    invalid_records = validate_purchase_records(records, timestamp_format).filter(
        col("reason").isNotNull()
    )
    first_error = F.min(struct("record_no", "reason"))
    rejected_files = Lookup.of(
        invalid_records.groupBy("file_name").agg(
            count("*").alias("bad_records"),
            first_error["record_no"].alias("first_bad_record"),
            first_error["reason"].alias("first_reason"),
        )
    )
    if rejected_files.row_count:
        log.warning(
            "%d files hold bad records and failed to load.", rejected_files.row_count
        )
    accepted_records = rejected_files.join_onto(records, ["file_name"], "left_anti")
    return parse_valid_records(accepted_records, timestamp_format), rejected_files.rows


def load_with_quarantine(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    load_name: str | None = None,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Append valid records at `source` to `table` and invalid ones to the `quarantine` directory.

    Returns the full quarantine table: the raw records, each with its `reason`. With a `load_name`,
    an interrupted load can be retried without duplicating rows in either output.
    """
    load_name = load_name or generate_unique_name("load")
    records = read_purchase_records(spark, source)
    validated = validate_purchase_records(records, timestamp_format)
    invalid_records = validated.filter(col("reason").isNotNull()).select(
        *records.columns, "reason"
    )
    quarantine_table = AppendTable(spark, quarantine, invalid_records.schema)
    quarantine_table.append(invalid_records, load_name)
    add_purchases(validated.filter(col("reason").isNull()), table, load_name)
    return quarantine_table.read()


def export_purchases(
    spark: SparkSession, table: str, staging: str, append: bool = False
) -> DataFrame:
    """Export the full table to `staging` as CSV files with headers, and return the staged data."""
    write_purchase_csv(read_purchase_table(spark, table), staging, append)
    return read_purchase_csv(spark, staging)


def export_database(
    spark: SparkSession,
    database: Database,
    table: str,
    staging: str,
    append: bool = False,
) -> DataFrame:
    """Export a purchase table from a relational database. See `export_purchases`."""
    write_purchase_csv(extract_purchases(spark, database, table), staging, append)
    return read_purchase_csv(spark, staging)
