"""Expressions for purchase line amounts.

Amounts are aggregated as decimals and cast to double only in the final output, so totals do not
depend on how the rows were partitioned.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Wide enough for any sum of line amounts, and keeps its type when summed again.
MONEY = "decimal(38,3)"


def line_amount() -> Column:
    """Return the exact product of `quantity` and `unit_price`, or null if either is null."""
    return col("quantity") * col("unit_price")


def line_amount_float32() -> Column:
    """Compute the line amount in float32 to reproduce figures published at that precision."""
    amount = col("quantity").cast("float") * col("unit_price").cast("float")
    return amount.cast("double")


def is_sale() -> Column:
    """Check whether the line is a sale (positive quantity)."""
    return col("quantity") > 0


def is_return() -> Column:
    """Check whether the line is a return (negative quantity)."""
    return col("quantity") < 0
