"""Market basket analysis and customer similarity.

A basket is the set of products sold under one invoice number.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, size

from patronlens.analytics.sales import distinct_customer_products, filter_complete_sales
from patronlens.operators.components import connected_components
from patronlens.operators.cooccurrence import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from patronlens.operators.neighbors import find_nearest_sets


def invoice_baskets(purchases: DataFrame) -> Baskets:
    """Build a basket for each invoice with at least one product sale."""
    columns = ("invoice_number", "stock_code")
    return Baskets.of(filter_complete_sales(purchases, *columns).select(*columns))


def basket_pairs(purchases: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that share at least `min_baskets` baskets, with confidence and lift."""
    baskets = invoice_baskets(purchases)
    pair_count = col("shared")
    return find_frequent_pairs(baskets, min_baskets).select(
        col("item_a").alias("stock_code_a"),
        col("item_b").alias("stock_code_b"),
        pair_count.alias("basket_count"),
        (pair_count / col("count_a")).alias("confidence_a"),
        (pair_count / col("count_b")).alias("confidence_b"),
        (pair_count / col("count_a") / (col("count_b") / baskets.count)).alias("lift"),
    )


def frequent_baskets(
    purchases: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 5,
) -> DataFrame:
    """Find frequent itemsets of 3 to `max_size` products, as candidates for bundles."""
    baskets = invoice_baskets(purchases)
    min_count = max(min_baskets, ceil(min_support * baskets.count))
    return find_frequent_itemsets(baskets, min_count, max_size).select(
        array_join("itemset", "|").alias("stock_codes"),
        size("itemset").alias("set_size"),
        col("shared").alias("basket_count"),
        (col("shared") / baskets.count).alias("support"),
    )


def product_families(
    purchases: DataFrame, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into families, each identified by its smallest `stock_code`.

    An edge links two products that share at least `min_baskets` baskets and whose basket sets have
    a Jaccard similarity of at least `min_jaccard`. Each connected component is a family.
    """
    baskets = invoice_baskets(purchases)
    pair_count = col("shared")
    union_count = col("count_a") + col("count_b") - pair_count
    edges = find_frequent_pairs(baskets, min_baskets).filter(
        pair_count * min_jaccard.denominator >= union_count * min_jaccard.numerator
    )
    families = connected_components(edges.select("item_a", "item_b"))
    products = baskets.rows().select(col("item").alias("node")).distinct()
    return products.join(families, "node", "left").select(
        col("node").alias("stock_code"),
        coalesce("component", "node").alias("family_code"),
        coalesce("component_size", lit(1)).alias("family_size"),
    )


def similar_customers(
    purchases: DataFrame, count: int = 5, min_products: int = 5
) -> DataFrame:
    """Find nearest neighbors by product overlap for customers with at least `min_products` items.

    Similarities are exact, but the search is approximate and may miss a closer neighbor.
    """
    return find_nearest_sets(
        distinct_customer_products(purchases), count, min_products
    ).select(
        col("owner").alias("customer_id"),
        col("rank").alias("neighbor_rank"),
        col("neighbor").alias("neighbor_id"),
        "similarity",
    )
