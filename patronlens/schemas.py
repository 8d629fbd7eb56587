"""Schemas and column length limits of the library's input tables."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per invoice line. The table has no primary key and all columns are nullable.
PURCHASES_SCHEMA = StructType(
    [
        StructField("invoice_number", StringType()),
        StructField("stock_code", StringType()),
        StructField("detail", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("unit_price", DecimalType(8, 3)),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

# Maximum length, in characters, of each text column in the purchase table.
PURCHASE_TEXT_LIMITS = {
    "invoice_number": 10,
    "stock_code": 20,
    "detail": 1000,
    "country": 20,
}

REVIEWS_SCHEMA = "review_id bigint, cid string, review_str string, review_time timestamp_ntz, delivery_date date"
CLASSIFIED_REVIEWS_SCHEMA = "cid string, positive_review int"
LABELED_REVIEWS_SCHEMA = (
    "label_id bigint, review_str string, sentiment int, holdout boolean"
)
STOP_WORDS_SCHEMA = "word string"
KEYWORDS_SCHEMA = "keyword string, weight int"

# Raw CSV uploads archived as Parquet: one row per record for purchases, per file for reviews.
CSV_RECORDS_SCHEMA = (
    "record_id bigint, file_name string, record_no int, record_text string"
)
CSV_FILES_SCHEMA = "file_name string, delivery_date date, file_text string"


def purchase_column_types(timestamp_type: str = "TIMESTAMP_NTZ") -> dict[str, str]:
    """Map purchase columns to SQL types; the timezone-naive `timestamp_type` varies by database."""
    types = {
        field.name: field.dataType.simpleString().upper() for field in PURCHASES_SCHEMA
    }
    varchar_types = {
        name: f"VARCHAR({limit})" for name, limit in PURCHASE_TEXT_LIMITS.items()
    }
    return types | varchar_types | {"invoice_date": timestamp_type}
