"""Expressions for parsing raw CSV text: comma-delimited, with quotes escaped by doubling.

Unlike Spark's built-in CSV reader, these expressions can report why a record is invalid, preserve
its raw text and handle a different header in each file. The regexes never backtrack, so parsing
time is linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_WELL_FORMED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",\r\n]*+)'
# Quoting begins only at the start of a field. An unterminated quote consumes the rest of the text.
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\n]*+'
_COMPLETE_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_RECORD = rf"(?!\r?(?:\n|\z)){_ANY_FIELD}(?:,{_ANY_FIELD})*+"

_INTEGER = r"[+-]?[0-9]+"
_PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DATE_AND_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_records(file_text: Column) -> Column:
    """Split a file into records, skipping empty lines. CRLF-terminated records keep their CR."""
    return regexp_extract_all(file_text, lit(_RECORD), 0)


def first_record(file_text: Column) -> Column:
    """Return the first record that `split_records` would produce, or an empty string if none."""
    return regexp_extract(file_text, _RECORD, 0)


def strip_line_ending(record: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record starting with this line continues on the next line."""
    return _matches(line, rf'(?:{_COMPLETE_FIELD},)*+"{_INSIDE_QUOTES}')


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving enclosing quotes."""
    field_pattern = rf'((?:"{_INSIDE_QUOTES}")?+[^,]*+),'
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def is_well_formed(record: Column, field_count: int) -> Column:
    """Check whether the record has exactly `field_count` fields and valid quoting."""
    return _matches(
        record, rf"{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{{field_count - 1}}}"
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null, and `""` an empty string."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).when(
        field != "", field
    )


def nonempty_field_text(field: Column) -> Column:
    """Like `field_text`, but an empty field is null whether it is quoted or not."""
    return when(field != '""', field_text(field))


def parse_value(
    text: Column, data_type: DataType, timestamp_format: str | None = None
) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range.

    Stricter than a cast: whitespace is not trimmed, "17.0" is not a valid integer and "1e3" is not
    a valid decimal. Decimals are rounded to their scale, with ties away from zero. Timestamps use
    `yyyy-MM-dd HH:mm:ss` unless `timestamp_format` specifies another pattern.
    """
    match data_type:
        case StringType():
            return text
        case TimestampNTZType() if timestamp_format:
            return _parse_formatted_time(text, timestamp_format)
        case TimestampNTZType():
            pattern = _DATE_AND_TIME
        case IntegralType():
            pattern = _INTEGER
        case DecimalType():
            pattern = _PLAIN_DECIMAL
        case _:
            raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}.")
    return when(_matches(text, pattern), text.try_cast(data_type))


def _parse_formatted_time(text: Column, timestamp_format: str) -> Column:
    # `to_timestamp_ntz` fails on bad input in ANSI mode; `try_to_timestamp` applies a time zone.
    options = {"timestampNTZFormat": timestamp_format, "sep": "\x1f"}
    return from_csv(text, "time timestamp_ntz", options)["time"]


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
