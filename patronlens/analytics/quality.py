"""Data quality checks for purchase and review issues that would distort the metric."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    length,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from patronlens.functions.customers import parse_customer_id, invalid_id_salt
from patronlens.functions.money import line_amount
from patronlens.functions.numbers import as_double, sum_or_zero
from patronlens.functions.times import interval_since_epoch, interval_to_seconds
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import compute_exact_medians
from patronlens.schemas import PURCHASES_SCHEMA


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's null count, exact distinct count, min and max in a single scan.

    Min and max use the length for strings and epoch seconds for `timestamp_ntz` columns.
    """

    def to_numeric(field: StructField) -> Column:
        column = col(field.name)
        if isinstance(field.dataType, StringType):
            return length(column)
        if isinstance(field.dataType, TimestampNTZType):
            return interval_to_seconds(interval_since_epoch(column))
        return column

    def build_profile(field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(to_numeric(field))).alias("null_count"),
            count_distinct(field.name).alias("distinct_count"),
            as_double(F.min(to_numeric(field))).alias("min_value"),
            as_double(F.max(to_numeric(field))).alias("max_value"),
        )

    profiles = df.agg(array(*map(build_profile, df.schema)).alias("profiles"))
    return profiles.select(inline("profiles"))


def find_duplicate_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Find duplicate purchase lines and the excess spend that the extra copies add."""
    return (
        purchases.groupBy(PURCHASES_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn("excess_amount", as_double((col("copies") - 1) * line_amount()))
        .withColumn("unit_price", as_double("unit_price"))
    )


def price_outliers(purchases: DataFrame, factor: int = 10) -> DataFrame:
    """Find lines priced at least `factor` times above or below their product's median price.

    Non-positive prices are excluded from both the output and the median.
    """
    price = col("unit_price")
    median = col("median")
    priced_lines = purchases.filter(col("stock_code").isNotNull() & (price > 0)).select(
        "invoice_number", "stock_code", "customer_id", "quantity", "unit_price"
    )
    return (
        Lookup.of(compute_exact_medians(priced_lines, "unit_price", ["stock_code"]))
        .join_onto(priced_lines, ["stock_code"])
        .filter((price >= median * factor) | (price * factor <= median))
        .select(*priced_lines.columns, as_double(median).alias("median_price"))
        .withColumn("unit_price", as_double(price))
    )


def reviewer_id_audit(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per raw `cid`, with its parsed `customer_id` and join status in the metric.

    The `status` is "missing" (null), "invalid" (unparseable), "no_purchases", "ambiguous" (one of
    several variants, each of which repeats the customer's spend) or "matched".
    """
    cid = col("cid")
    customer_id = col("customer_id")
    ids = reviews.groupBy("cid").agg(count("*").alias("review_rows"))
    ids = ids.withColumns(
        {"customer_id": parse_customer_id(cid), "spread": invalid_id_salt(cid)}
    )
    buyers = purchases.filter(customer_id.isNotNull()).select("customer_id").distinct()
    buyers = buyers.withColumns({"spread": lit(0), "is_buyer": lit(True)})

    customer_window = Window.partitionBy("customer_id", "spread")
    variant_count = count("review_rows").over(customer_window)
    status = (
        when(cid.isNull(), "missing")
        .when(customer_id.isNull(), "invalid")
        .when(count("is_buyer").over(customer_window) == 0, "no_purchases")
        .when(variant_count > 1, "ambiguous")
        .otherwise("matched")
    )
    return (
        ids.unionByName(buyers, allowMissingColumns=True)
        .select(
            "cid",
            "customer_id",
            "review_rows",
            when(customer_id.isNotNull(), variant_count).alias("spellings"),
            status.alias("status"),
        )
        .filter(col("review_rows").isNotNull())
    )


def review_delivery_report(reviews: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Count new, resent, late and incomplete reviews per delivery date, zero-filling gaps."""

    def is_null_or_empty(column: str) -> Column:
        return col(column).isNull() | (col(column) == "")

    delay_days = datediff("delivery_date", col("review_time").cast("date"))
    deliveries = reviews.select(
        "delivery_date",
        lit(1).alias("row_count"),
        when(delay_days >= late_after_days, 1).alias("late_count"),
        when(is_null_or_empty("cid"), 1).alias("no_cid_count"),
        when(is_null_or_empty("review_str"), 1).alias("no_text_count"),
    )
    first_deliveries = reviews.groupBy("review_id").agg(
        F.min("delivery_date").alias("delivery_date"), lit(1).alias("new_count")
    )
    epoch_days = sequence(
        *(unix_date(agg_fn("delivery_date")) for agg_fn in (F.min, F.max))
    )
    date_spine = (
        reviews.agg(epoch_days.alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date("day").alias("delivery_date"))
    )
    return (
        deliveries.unionByName(first_deliveries, allowMissingColumns=True)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("delivery_date")
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("row_count", "new_count")),
            (sum_or_zero("row_count") - sum_or_zero("new_count")).alias("repeat_count"),
            *(
                sum_or_zero(n).alias(n)
                for n in ("late_count", "no_cid_count", "no_text_count")
            ),
        )
    )
