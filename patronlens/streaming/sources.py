"""Streaming sources for files that arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from patronlens import schemas
from patronlens.operators.execution import ensure_scan_parallelism
from patronlens.sources.csv_files import read_csv_records
from patronlens.sources.filesystem import any_path_matches, escape_glob, is_archive
from patronlens.sources.review_files import read_review_csv, parse_archived_reviews

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_purchases(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Stream purchase line items from Parquet, reading at most `max_files` files per batch."""
    return _stream_parquet(spark, location, schemas.PURCHASES_SCHEMA, max_files)


def stream_reviews(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Stream delivered reviews from Parquet, reading at most `max_files` files per batch."""
    return _stream_parquet(spark, location, schemas.REVIEWS_SCHEMA, max_files)


def stream_csv_files(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Stream vendor CSV files or an `Archive` of them. Read batches with `read_batch_reviews`."""
    if is_archive(location):
        return _stream_parquet(spark, location, schemas.CSV_FILES_SCHEMA, max_files)
    return _stream_paths(spark, location, max_files)


def stream_csv_records(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Stream CSV uploads or an `Archive` of their records. Read batches with `read_batch_records`."""
    if is_archive(location):
        return _stream_parquet(spark, location, schemas.CSV_RECORDS_SCHEMA, max_files)
    return _stream_paths(spark, location, max_files)


def read_batch_reviews(batch_df: DataFrame) -> DataFrame:
    """Read the reviews in a `stream_csv_files` batch."""
    if "path" not in batch_df.columns:
        return parse_archived_reviews(batch_df)
    return read_review_csv(batch_df.sparkSession, _collect_path_patterns(batch_df))


def read_batch_records(batch_df: DataFrame) -> DataFrame:
    """Read the records in a `stream_csv_records` batch. Only archived records have a `record_id`."""
    if "path" not in batch_df.columns:
        return ensure_scan_parallelism(batch_df)
    return read_csv_records(batch_df.sparkSession, _collect_path_patterns(batch_df))


def _stream_paths(
    spark: SparkSession, location: str, max_files: int | None
) -> DataFrame:
    """Stream only file paths, so that each batch can read files of any size in splits."""
    reader = (
        _build_stream_reader(spark, max_files)
        .format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
    )
    return reader.load(location, recursiveFileLookup=True).select("path")


def _collect_path_patterns(batch_df: DataFrame) -> list[str]:
    return [escape_glob(row.path) for row in batch_df.collect()]


def _stream_parquet(
    spark: SparkSession, location: str, schema: StructType | str, max_files: int | None
) -> DataFrame:
    if not any_path_matches(spark, location):
        raise FileNotFoundError(f"There is nothing to stream at {location}.")
    # The streaming file source rejects a single-file path but accepts a glob matching only that file.
    parent, separator, name = location.rstrip("/").rpartition("/")
    pattern = (
        f"{parent}{separator}{{{name}}}" if name.endswith(".parquet") else location
    )
    return _build_stream_reader(spark, max_files).schema(schema).parquet(pattern)


def _build_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
