"""Read vendor review deliveries: CSV files whose column order is defined by each file's header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    octet_length,
    transform,
)

from patronlens.functions import csv
from patronlens.operators.execution import (
    repartition_for_fan_out,
    count_input_splits,
    with_computed_once,
)
from patronlens.operators.joins import Lookup
from patronlens.schemas import CSV_FILES_SCHEMA
from patronlens.sources.csv_files import (
    read_csv_files,
    record_text_or_fail,
    split_files_into_records,
    get_whole_file_limit,
)
from patronlens.sources.filesystem import is_archive

REVIEW_FIELDS = ("cid", "review_str")


def read_review_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the `file_name`, `delivery_date`, `cid` and `review_str` of every non-header record.

    `location` points to raw CSV files or to an `Archive` with one row per file. Field text is
    preserved exactly. Empty fields, missing fields and columns absent from the header are null;
    other columns and extra fields are ignored.
    """
    if is_archive(location):
        return parse_archived_reviews(
            spark.read.schema(CSV_FILES_SCHEMA).parquet(location)
        )
    return read_review_csv(spark, location)


def read_review_csv(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read reviews from the CSV files at `location`, including subdirectories."""
    small_files, large_file_records = read_csv_files(spark, location)
    reviews = _reviews(_split_records_with_positions(small_files))
    return (
        reviews
        if large_file_records is None
        else reviews.union(_parse_review_records(large_file_records))
    )


def parse_archived_reviews(archive: DataFrame) -> DataFrame:
    """Parse reviews from archive rows that each hold an entire file in `file_text`.

    Records from large files are always repartitioned. If there are no more input splits than cores,
    all records are repartitioned, because the task with the most text would be a straggler.
    """

    def split_and_repartition(files: DataFrame) -> DataFrame:
        return repartition_for_fan_out(
            _split_records_with_positions(files), "file_name", "record_no"
        )

    spark = archive.sparkSession
    if count_input_splits(archive) <= spark.sparkContext.defaultParallelism:
        return _reviews(split_and_repartition(archive))
    is_large = octet_length("file_text") > get_whole_file_limit(spark)
    small_file_records = _split_records_with_positions(archive.filter(~is_large))
    return _reviews(
        small_file_records.union(split_and_repartition(archive.filter(is_large)))
    )


def _parse_review_records(records: DataFrame) -> DataFrame:
    """Parse reviews from CSV records, where a single file may span multiple partitions."""
    headers = records.filter(col("record_no") == 1).select(
        "file_name", _field_positions(record_text_or_fail(records)).alias("positions")
    )
    return _reviews(Lookup.of(headers).join_onto(records, ["file_name"]))


def _split_records_with_positions(files: DataFrame) -> DataFrame:
    header = csv.strip_line_ending(csv.first_record(col("file_text")))
    return split_files_into_records(
        with_computed_once(files, positions=_field_positions(header))
    )


def _field_positions(header: Column) -> Column:
    """Return the zero-based index of each review field in the header, or -1 if it is missing."""
    names = transform(csv.split_fields(header), csv.field_text)
    return array(
        *((array_position(names, name) - 1).cast("int") for name in REVIEW_FIELDS)
    )


def _reviews(records: DataFrame) -> DataFrame:
    data_records = records.filter(col("record_no") != 1)
    return with_computed_once(
        data_records, fields=csv.split_fields(record_text_or_fail(records))
    ).select(
        "file_name",
        "delivery_date",
        *(
            csv.nonempty_field_text(get("fields", col("positions")[i])).alias(name)
            for i, name in enumerate(REVIEW_FIELDS)
        ),
    )
