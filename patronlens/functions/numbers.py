"""Numeric expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no non-null inputs."""
    return zeroifnull(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if `denominator` is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def as_double(value: Column | str) -> Column:
    """Cast `value` to double. A column passed by name keeps that name."""
    return (col(value) if isinstance(value, str) else value).cast("double")
