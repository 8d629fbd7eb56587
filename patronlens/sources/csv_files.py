"""Read raw CSV files of any size into a DataFrame of records.

Quoted fields can contain line breaks, and for such files Spark's CSV reader uses one task per file.
Here a small file is split into records within one task, and a large one is read in parallel splits.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    posexplode,
    raise_error,
)

from patronlens.functions import csv
from patronlens.operators.execution import count_input_splits
from patronlens.sources.csv_splits import assemble_records_from_lines

WHOLE_FILE_LIMIT_SETTING = "spark.patronlens.wholeFileLimitBytes"
DEFAULT_WHOLE_FILE_LIMIT_BYTES = 32 * 1024 * 1024

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class CsvFiles(NamedTuple):
    """The `small_files` of a location, one row per file, and the records of any large files."""

    small_files: DataFrame
    records_of_large_files: DataFrame | None


def get_whole_file_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a file that is read whole by a single task."""
    return int(
        spark.conf.get(WHOLE_FILE_LIMIT_SETTING, str(DEFAULT_WHOLE_FILE_LIMIT_BYTES))
    )


def read_csv_files(spark: SparkSession, location: str | list[str]) -> CsvFiles:
    """Read `location` recursively, loading small files whole and large files in parallel splits."""
    max_bytes = get_whole_file_limit(spark)
    is_small = col("_metadata.file_size") <= max_bytes
    files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    small_files = _to_file_rows(files.filter(is_small))
    # The size filter prunes the listing, so this opens no file and usually avoids a second listing.
    if count_input_splits(files.filter(~is_small)) == 0:
        return CsvFiles(small_files, None)
    lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True).filter(
        ~is_small
    )
    split_start = col("_metadata.file_block_start").alias("split_start")
    lines = lines.select(
        *_file_metadata_columns(), split_start, col("value").alias("line")
    )
    return CsvFiles(small_files, assemble_records_from_lines(lines, max_bytes))


def read_csv_records(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read all CSV records at or below `location`, including headers and skipping empty lines.

    The columns are `file_name` (the full path), `delivery_date` (the file's modification date),
    `record_no` (1-based within each file) and `record_text` (without its line ending). The text is
    null if an unterminated quote spans more than the whole-file size limit.
    """
    small_files, large_file_records = read_csv_files(spark, location)
    records = split_files_into_records(small_files)
    return (
        records
        if large_file_records is None
        else records.unionByName(large_file_records)
    )


def record_text_or_fail(records: DataFrame) -> Column:
    """Return `record_text`, failing the job on an oversized unterminated record.

    Intended for readers that cannot reject individual records.
    """
    file_name = col("file_name") if "file_name" in records.columns else lit("a file")
    error_message = concat(lit("A quote is never closed in "), file_name)
    return coalesce("record_text", raise_error(error_message))


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per record, with its `record_no` and `record_text`."""
    records = posexplode(csv.split_records(col("file_text"))).alias(
        "position", "record"
    )
    return files.select("*", records).select(
        *files.drop("file_text").columns,
        (col("position") + 1).cast("bigint").alias("record_no"),
        csv.strip_line_ending(col("record")).alias("record_text"),
    )


def _to_file_rows(files: DataFrame) -> DataFrame:
    text = ltrim("value", lit(_BYTE_ORDER_MARK))
    return files.select(*_file_metadata_columns(), text.alias("file_text"))


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").cast("date").alias("delivery_date"),
    ]
