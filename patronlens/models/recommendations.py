"""Product recommendations based on association rules mined from purchase history."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
)

from patronlens.analytics.baskets import invoice_baskets
from patronlens.analytics.sales import distinct_customer_products, filter_complete_sales
from patronlens.functions.numbers import sum_or_zero
from patronlens.operators.cooccurrence import find_frequent_pairs
from patronlens.operators.execution import get_shuffle_partitions
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import top_per_key, with_global_row_number
from patronlens.operators.skew import HotKeys
from patronlens.workspace import materialize

_MIN_BASKETS_PER_RULE = 3
_RANKS_PER_ROW = 10_000
# Each applied rule uses about 12 bytes during the sort.
_APPLIED_RULES_PER_TASK = 20_000_000


def recommend_products(
    history: DataFrame, count: int = 10, min_confidence: float = 0.05
) -> DataFrame:
    """Recommend `count` products to each buyer in `history`, excluding those already purchased.

    A product's score is the summed confidence of its rules whose antecedent the customer has
    bought. If the rules yield too few products, the list is backfilled with the most popular ones.
    The default `min_confidence` predicted the most future purchases; weaker rules add more noise
    than signal.
    """
    history = filter_complete_sales(history, "customer_id", "stock_code")
    index = _build_product_index(history)
    history = index.join_onto(history, ["stock_code"]).select(
        "invoice_number", "customer_id", "quantity", col("number").alias("stock_code")
    )
    history = history if index.broadcastable else materialize(history)

    purchased = materialize(distinct_customer_products(history))
    recommended = materialize(
        _recommend_from_rules(
            purchased, _mine_association_rules(history, min_confidence), count
        )
    )
    fallbacks = _recommend_popular_products(purchased, recommended, count)
    ranked = _select_top_products(
        recommended.drop("product_rank").unionByName(fallbacks), count
    )
    ranked = ranked.select(
        "customer_id", "product_rank", col("stock_code").alias("number")
    )
    ranked = ranked if index.broadcastable else materialize(ranked)
    return index.join_onto(ranked, ["number"]).select(
        "customer_id", "product_rank", "stock_code"
    )


def _build_product_index(history: DataFrame) -> Lookup:
    """Map each `stock_code` to a compact surrogate key, `number`, with the same sort order."""
    codes = with_global_row_number(
        history.select("stock_code").distinct(), ["stock_code"], "number"
    )
    return Lookup.of(codes.withColumn("number", col("number").cast("int")))


def _mine_association_rules(history: DataFrame, min_confidence: float) -> Lookup:
    """Return the rule consequents (`companions`) and confidences (`scores`) per `stock_code`.

    Scores are stored as integer millionths, so sums are order-independent and ties break
    deterministically.
    """
    directions = (
        struct(
            col(f"item_{antecedent}").alias("stock_code"),
            col(f"item_{consequent}").alias("companion"),
            (col("shared") / col(f"count_{antecedent}")).alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    )
    pairs = find_frequent_pairs(invoice_baskets(history), _MIN_BASKETS_PER_RULE)
    rules = pairs.select(inline(array(*directions)))
    rules = rules.filter(col("confidence") >= min_confidence)
    rule = struct("companion", (col("confidence") * 1e6).cast("int").alias("score"))
    grouped_rules = rules.groupBy("stock_code").agg(collect_list(rule).alias("rules"))
    columns = {"companions": col("rules.companion"), "scores": col("rules.score")}
    return Lookup.of(grouped_rules.withColumns(columns).drop("rules"))


def _recommend_from_rules(purchased: DataFrame, rules: Lookup, count: int) -> DataFrame:
    """Return each customer's top `count` products by rule score.

    A product's rules are shuffled as one row per buyer, and each task aggregates a few customers at
    a time. Hot customer keys are salted by consequent to spread them across all tasks. Every
    product also gets a rule to itself with a null score, which marks it as already purchased.
    """
    empty = array().cast("array<int>")

    def apply_rules(purchases: DataFrame) -> DataFrame:
        return rules.join_onto(purchases, ["stock_code"], "left").select(
            "customer_id",
            concat(coalesce("companions", empty), array("stock_code")).alias(
                "companions"
            ),
            concat(coalesce("scores", empty), array(lit(None))).alias("scores"),
        )

    hot_keys = HotKeys.of(purchased, ["customer_id"])
    non_skewed = purchased.filter(~hot_keys.is_hot())
    if rules.broadcastable:
        # Identical rule lists compress well when adjacent. A sort-merge join already orders them.
        non_skewed = non_skewed.sortWithinPartitions("stock_code")
    candidates = apply_rules(non_skewed).withColumn("part", lit(0))
    if hot_keys:
        rule = inline(arrays_zip("companions", "scores"))
        exploded = apply_rules(purchased.filter(hot_keys.is_hot())).select(
            "customer_id", rule
        )
        candidates = candidates.union(
            exploded.select(
                "customer_id", array("companions"), array("scores"), "companions"
            )
        )
    partitioned = candidates.repartition(
        _estimate_partition_count(purchased, rules), "customer_id", "part"
    ).drop("part")
    top_scores = partitioned.sortWithinPartitions("customer_id").mapInArrow(
        partial(_aggregate_top_scores, count=count),
        purchased.schema.toNullable().add("score", "long"),
    )
    return _select_top_products(top_scores, count)


def _estimate_partition_count(purchased: DataFrame, rules: Lookup) -> int:
    """Estimate the partition count that lets each task sort its applied rules in memory."""
    sizes = rules.rows.select("stock_code", size("scores").alias("size"))
    buyer_counts = purchased.groupBy("stock_code").count().join(sizes, "stock_code")
    [applied_rule_count] = buyer_counts.agg(
        sum_or_zero(col("count") * col("size"))
    ).first()
    return max(
        get_shuffle_partitions(purchased),
        -(-applied_rule_count // _APPLIED_RULES_PER_TASK),
    )


def _aggregate_top_scores(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each customer's top `count` summed scores. The input must be sorted by customer."""
    keys = ["customer_id", "stock_code"]
    keep_nulls = pc.ScalarAggregateOptions(skip_nulls=False)
    pending = []
    for batch in filter(len, batches):
        customers, consequents, scores = batch.columns
        repeated_customers = customers.take(pc.list_parent_indices(scores))
        columns = [
            repeated_customers,
            consequents.flatten(),
            scores.flatten().cast(pa.int64()),
        ]
        applied_rules = pa.concat_tables(
            [*pending, pa.table(columns, [*keys, "score"])]
        )
        groups = applied_rules.group_by(keys, use_threads=False)
        sums = groups.aggregate([("score", "sum", keep_nulls)]).rename_columns(
            [*keys, "score"]
        )
        is_last_customer = pc.equal(sums["customer_id"], customers[-1])
        pending = [sums.filter(is_last_customer)]
        yield from _top_n_per_customer(sums.filter(pc.invert(is_last_customer)), count)
    for sums in pending:
        yield from _top_n_per_customer(sums, count)


def _top_n_per_customer(sums: pa.Table, count: int) -> list[pa.RecordBatch]:
    order = [
        ("customer_id", "ascending"),
        ("score", "descending"),
        ("stock_code", "ascending"),
    ]
    ranked = sums.drop_null().sort_by(order)
    customers = ranked["customer_id"].to_numpy()
    ranks = np.arange(len(customers)) - np.searchsorted(customers, customers)
    return ranked.filter(ranks < count).to_batches()


def _recommend_popular_products(
    purchased: DataFrame, recommended: DataFrame, count: int
) -> DataFrame:
    """Return popular products to backfill short lists, scored below any rule-based recommendation.

    For a customer who bought n products, at least `count` of the n + `count` most popular are new,
    so the number of candidates is bounded by the number of purchases plus `count` per customer.
    """
    complete_customers = recommended.filter(col("product_rank") == count)
    depths = (
        purchased.groupBy("customer_id")
        .agg((F.count("*") + count).alias("depth"))
        .join(complete_customers, "customer_id", "left_anti")
    )
    start = col("first")
    ranks = depths.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    ).select(
        "customer_id",
        explode(sequence(start, least("depth", start + _RANKS_PER_ROW - 1))).alias(
            "rank"
        ),
    )
    excluded = purchased.unionByName(recommended.select(purchased.columns))
    return (
        Lookup.of(_rank_by_popularity(purchased))
        .join_onto(ranks, ["rank"])
        .select("customer_id", "stock_code", (-col("rank")).alias("score"))
        .join(excluded, ["customer_id", "stock_code"], "left_anti")
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Rank products by descending buyer count, starting at 1."""
    counts = purchased.groupBy("stock_code").count()
    return with_global_row_number(counts, [desc("count"), "stock_code"], "rank").drop(
        "count"
    )


def _select_top_products(scores: DataFrame, count: int) -> DataFrame:
    order = [desc("score"), "stock_code"]
    return top_per_key(
        scores, count, keys=["customer_id"], order=order, rank="product_rank"
    )
