"""Join key helpers for matching a review's free-text `cid` to a purchase's `customer_id`."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when, xxhash64


def parse_customer_id(cid: Column) -> Column:
    """Parse `cid` as a 64-bit integer, ignoring surrounding whitespace; null if invalid.

    "7", "007" and " +7" all parse to 7. "7.0", "guest" and values that overflow return null.
    """
    digits = regexp_extract(cid, r"\A\s*+([+-]?[0-9]++)\s*+\z", 1)
    return nullif(digits, lit("")).try_cast("bigint")


def invalid_id_salt(cid: Column) -> Column:
    """Return a shuffle salt: 0 if `cid` is a valid customer ID, otherwise a hash of `cid`.

    All invalid IDs parse to a null `customer_id`. Adding this salt to the shuffle key spreads them
    across partitions to avoid skew, without changing which rows match.
    """
    return when(parse_customer_id(cid).isNull(), xxhash64(cid)).otherwise(0)
