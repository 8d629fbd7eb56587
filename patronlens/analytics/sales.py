"""Sales metrics by invoice, country, month and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    struct,
    when,
)

from patronlens.analytics.activity import (
    review_summary_aggregates,
    reviews_per_customer,
)
from patronlens.functions.money import is_return, is_sale, line_amount
from patronlens.functions.numbers import as_double, safe_divide, sum_or_zero
from patronlens.functions.times import month_start
from patronlens.operators.joins import Lookup


def filter_complete_sales(purchases: DataFrame, *required_columns: str) -> DataFrame:
    """Return purchase lines with a positive quantity and no nulls in `required_columns`."""
    sales = purchases.filter(is_sale())
    for column in required_columns:
        sales = sales.filter(col(column).isNotNull())
    return sales


def distinct_customer_products(purchases: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `stock_code`) pairs across all sales."""
    key_columns = ("customer_id", "stock_code")
    return (
        filter_complete_sales(purchases, *key_columns).select(*key_columns).distinct()
    )


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate by invoice number and customer, including credit notes and anonymous invoices."""
    return (
        purchases.filter(col("invoice_number").isNotNull())
        .groupBy("invoice_number", "customer_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("product_count"),
            F.sum("quantity").alias("units"),
            as_double(F.sum(line_amount())).alias("amount"),
        )
    )


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate lines, invoices, buyers, revenue and returns by country and month, with subtotals.

    `grain` distinguishes subtotals from a null country or month. Lines are pre-aggregated by
    invoice because the cube and its two distinct counts expand each input row into twelve.
    """
    month = month_start(col("invoice_date")).alias("month_start")
    invoices = purchases.groupBy("country", month, "invoice_number", "customer_id").agg(
        count("*").alias("lines"),
        F.sum(line_amount()).alias("net"),
        F.sum(when(is_return(), -line_amount())).alias("returned"),
    )
    grains_by_grouping_id = lit(["country_month", "country", "month", "total"])
    totals = invoices.cube("country", "month_start").agg(
        grains_by_grouping_id[grouping_id()].alias("grain"),
        F.sum("lines").alias("line_count"),
        count_distinct("invoice_number").alias("invoice_count"),
        count_distinct("customer_id").alias("customer_count"),
        as_double(sum_or_zero("net")).alias("net_amount"),
        as_double(sum_or_zero("returned")).alias("returned_amount"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def product_summary(purchases: DataFrame) -> DataFrame:
    """Return each product's most common description, units sold/returned, revenue and buyers."""
    lines = purchases.filter(col("stock_code").isNotNull())
    description_totals = lines.groupBy("stock_code", "detail").agg(
        count("*").alias("uses"),
        F.sum(when(is_sale(), col("quantity"))).alias("sold"),
        (-F.sum(when(is_return(), col("quantity")))).alias("returned"),
        F.sum(line_amount()).alias("net"),
    )
    frequency_sort_key = when(col("detail").isNotNull(), struct(-col("uses"), "detail"))
    products = description_totals.groupBy("stock_code").agg(
        F.min(frequency_sort_key)["detail"].alias("detail"),
        sum_or_zero("sold").alias("units_sold"),
        sum_or_zero("returned").alias("units_returned"),
        safe_divide(sum_or_zero("returned"), sum_or_zero("sold")).alias("return_rate"),
        as_double(sum_or_zero("net")).alias("net_amount"),
    )
    buyer_counts = (
        distinct_customer_products(purchases)
        .groupBy("stock_code")
        .agg(count("*").alias("buyer_count"))
    )
    return products.join(buyer_counts, "stock_code", "left").fillna({"buyer_count": 0})


def product_buyer_sentiment(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Aggregate reviewer count, review count and sentiment across each product's buyers."""
    reviewer_lookup = Lookup.of(reviews_per_customer(classified))
    return (
        reviewer_lookup.join_onto(
            distinct_customer_products(purchases), ["customer_id"], "left"
        )
        .groupBy("stock_code")
        .agg(count("*").alias("buyer_count"), *review_summary_aggregates())
    )
