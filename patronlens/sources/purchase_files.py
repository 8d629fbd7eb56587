"""Read purchase uploads: CSV files with a header row, mapped to the table schema by position."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, length, struct, when

from patronlens.functions import csv
from patronlens.operators.execution import ensure_scan_parallelism, with_computed_once
from patronlens.schemas import (
    CSV_RECORDS_SCHEMA,
    PURCHASE_TEXT_LIMITS,
    PURCHASES_SCHEMA,
)
from patronlens.sources.csv_files import read_csv_records, record_text_or_fail
from patronlens.sources.filesystem import is_archive

BAD_SHAPE = "shape"


def read_purchase_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the `file_name`, `record_no` and `record_text` of every record, including headers.

    `location` points to raw CSV files or to an `Archive` with one row per record. Archived
    records also have a `record_id`.
    """
    if is_archive(location):
        return ensure_scan_parallelism(
            spark.read.schema(CSV_RECORDS_SCHEMA).parquet(location)
        )
    return read_csv_records(spark, location).drop("delivery_date")


def drop_headers(records: DataFrame) -> DataFrame:
    """Drop the first record of each file, regardless of its content."""
    return records.filter(col("record_no") != 1)


def validate_purchase_records(
    records: DataFrame, timestamp_format: str | None = None
) -> DataFrame:
    """Add the eight typed columns and a rejection `reason`, which is null for valid records.

    The reason is "shape" for a wrong field count or malformed quoting. Otherwise it names the first
    column whose value is too long, unparseable or out of range. An unquoted empty field is a valid
    null. Headers are dropped.
    """
    raw_df = _with_field_texts(drop_headers(records), csv.field_text)
    parsed_df = with_computed_once(raw_df, **_parse_field_values(timestamp_format))
    text = col("record_text")
    reason = when(
        text.isNull() | ~csv.is_well_formed(text, len(PURCHASES_SCHEMA)), BAD_SHAPE
    )
    for name in PURCHASES_SCHEMA.names:
        reason = reason.when(_has_type_mismatch(name), name)
    return with_computed_once(parsed_df, reason=reason).drop("texts")


def parse_valid_records(
    records: DataFrame, timestamp_format: str | None = None
) -> DataFrame:
    """Parse records that have already passed `validate_purchase_records` into purchases."""
    raw_df = _with_field_texts(drop_headers(records), csv.field_text)
    return raw_df.withColumns(_parse_field_values(timestamp_format)).select(
        PURCHASES_SCHEMA.names
    )


def scan_purchase_records(
    records: DataFrame, timestamp_format: str | None = None
) -> DataFrame:
    """Parse purchases permissively: missing, empty or unparseable fields become null.

    Rows with such fields are kept. Extra fields, headers and empty records are dropped, and text
    length limits are not enforced.
    """
    data_records = drop_headers(records).filter(record_text_or_fail(records) != "")
    raw_df = _with_field_texts(data_records, csv.nonempty_field_text)
    return raw_df.withColumns(_parse_field_values(timestamp_format)).select(
        PURCHASES_SCHEMA.names
    )


def _with_field_texts(
    records: DataFrame, extract_text: Callable[[Column], Column]
) -> DataFrame:
    """Add a `texts` struct holding the string value of each purchase column.

    Splitting, unquoting and casting must stay separate steps. As one expression they generate a
    method too large for the JVM to JIT-compile, which runs four times slower.
    """
    split_df = with_computed_once(records, fields=csv.split_fields(col("record_text")))
    texts = (
        extract_text(get("fields", i)).alias(name)
        for i, name in enumerate(PURCHASES_SCHEMA.names)
    )
    return with_computed_once(split_df, texts=struct(*texts)).drop("fields")


def _parse_field_values(timestamp_format: str | None) -> dict[str, Column]:
    return {
        field.name: csv.parse_value(
            col("texts")[field.name], field.dataType, timestamp_format
        )
        for field in PURCHASES_SCHEMA
    }


def _has_type_mismatch(column_name: str) -> Column:
    if column_name in PURCHASE_TEXT_LIMITS:
        return length(column_name) > PURCHASE_TEXT_LIMITS[column_name]
    return col("texts")[column_name].isNotNull() & col(column_name).isNull()
