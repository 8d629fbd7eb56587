"""Exact item co-occurrence counts for baskets of any size.

* A regular basket has bounded size and is stored as one sorted array. Each item is sent with its
  suffix (the items after it) to the task counting its pairs, so infrequent pairs are not shuffled.
* An item's largest few baskets (fewer than the support threshold) cannot make a pair frequent on
  their own. They are skipped when generating that item's pairs and only probed for candidates found
  elsewhere. Any number of large baskets thus costs linear work unless they overlap that often.
* Pair generation for the remaining items of a large basket is distributed across many tasks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patronlens.functions.numbers import sum_or_zero
from patronlens.operators.execution import (
    get_shuffle_partitions,
    repartition_for_fan_out,
)
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import top_per_key
from patronlens.workspace import materialize

_MAX_PROBED_BASKETS = 8
_PAIR_COLUMNS = ("item_a", "item_b")


@dataclass(frozen=True)
class Baskets:
    """The deduplicated items of each basket, materialized once.

    In `parts`, a regular `basket` is one row with its sorted `items`. A large basket, with more
    than `array_limit` lines, has one row per item (`lone_item`) instead.
    """

    parts: DataFrame
    array_limit: int
    count: int
    large_count: int
    total_size: int

    @classmethod
    def of(cls, lines: DataFrame, array_limit: int = 1024) -> "Baskets":
        """Build baskets from (basket, item) rows, which may contain duplicates but not nulls."""
        lines = lines.toDF("basket", "item")
        large_baskets = Lookup.of(
            _compute_basket_sizes(lines).filter(col("size") > array_limit)
        )
        lone_item = when(col("size").isNotNull(), col("item")).alias("lone_item")
        parts = materialize(
            large_baskets.join_onto(lines, ["basket"], "left")
            .groupBy("basket", lone_item)
            .agg(sort_array(collect_set("item")).alias("items"))
        )
        regular_count, size = parts.agg(
            count_if(~_is_large_basket()), sum_or_zero(F.size("items"))
        ).first()
        return cls(
            parts,
            array_limit,
            regular_count + large_baskets.row_count,
            large_baskets.row_count,
            size,
        )

    def rows(self) -> DataFrame:
        """Return one row per distinct `basket` and `item`."""
        return _explode_items(self.parts)

    def arrays(self) -> DataFrame:
        """Return each regular `basket` with its sorted `items`."""
        return self.parts.filter(~_is_large_basket()).drop("lone_item")

    def large_rows(self) -> DataFrame:
        """Return one row per distinct `basket` and `item`, for large baskets only."""
        return _explode_items(self.parts.filter(_is_large_basket()))


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Find pairs `item_a` < `item_b` whose support count (`shared`) is at least `min_count`.

    `count_a` and `count_b` are the numbers of baskets containing each item.
    """
    items = _find_frequent_items(baskets, min_count)
    skew_threshold = baskets.total_size / get_shuffle_partitions(items.rows)
    hot_items = [
        row.item for row in items.rows.filter(col("count") > skew_threshold).collect()
    ]
    if baskets.large_count:
        pairs = _find_pairs_with_large_baskets(baskets, items, hot_items, min_count)
    else:
        suffixes = _explode_with_suffixes(baskets.arrays()).withColumn(
            "needed", lit(min_count)
        )
        pairs = _join_pair_items(materialize(_count_pairs(suffixes, hot_items)), items)
    return pairs.select(*_PAIR_COLUMNS, "shared", "count_a", "count_b")


def find_frequent_itemsets(
    baskets: Baskets, min_count: int, max_size: int
) -> DataFrame:
    """Find each sorted `itemset` of 3 to `max_size` items `shared` by at least `min_count` baskets.

    Itemsets grow one item at a time, using only items already known to be frequent with all but the
    set's last item. MLlib's FP-growth has no itemset size limit, so a few long, similar baskets
    would make it enumerate exponentially many sets. Large baskets are never collected into one
    array: each item gets its own row, with only the basket's items that it frequently pairs with.
    """
    pruned = _find_frequent_items(baskets, min_count).join_onto(
        baskets.rows(), ["item"], "left_semi"
    )
    baskets = Baskets.of(pruned.select("basket", "item"), baskets.array_limit)
    pairs = find_frequent_pairs(baskets, min_count)
    extensions = _group_by_prefix(
        pairs.withColumns({"prefix": array("item_a"), "item": pairs.item_b})
    )

    arrays = materialize(repartition_for_fan_out(baskets.arrays(), "basket"))
    candidates = _prune_infrequent_items(
        _extend_prefixes(arrays.withColumn("prefix", F.slice("items", 1, 0))),
        extensions,
    )
    if baskets.large_count:
        candidates = candidates.unionByName(
            _find_large_basket_extensions(baskets.large_rows(), extensions)
        )

    levels = []
    for _ in range(3, max_size + 1):
        occurrences = _extend_prefixes(candidates)
        extensions = _find_frequent_extensions(occurrences, min_count)
        levels.append(extensions.rows.select("prefix", inline("next")))
        if not extensions.row_count:
            break
        candidates = _prune_infrequent_items(occurrences, extensions)
    itemset = array_append("prefix", col("item")).alias("itemset")
    return reduce(DataFrame.union, levels).select(itemset, "shared")


def _find_pairs_with_large_baskets(
    baskets: Baskets, items: Lookup, hot_items: list, min_count: int
) -> DataFrame:
    """Find frequent pairs, probing rather than expanding each item's largest baskets."""
    large = Lookup.of(_compute_basket_sizes(baskets.large_rows())).join_onto(
        baskets.large_rows(), ["basket"]
    )
    large = items.join_onto(large, ["item"], "left_semi")
    large = Lookup.of(large.select("item", struct("size", "basket").alias("place")))
    probe_limit = min(min_count - 1, _MAX_PROBED_BASKETS)
    largest = top_per_key(
        large.rows, probe_limit, keys=["item"], order=[desc("place")], rank="rank"
    )
    probe_lists = largest.groupBy("item").agg(
        sort_array(collect_list("place")).alias("consulted")
    )
    items = Lookup.of(items.rows.join(probe_lists, "item", "left"))

    is_probed = coalesce(array_contains("consulted", col("place")), lit(False))
    remaining = items.join_onto(large.rows, ["item"]).filter(~is_probed)
    remaining = materialize(remaining.select("place.basket", "item"))
    suffixes = _explode_with_suffixes(baskets.arrays())
    if not remaining.isEmpty():
        suffixes = suffixes.unionByName(
            _explode_with_suffix_chunks(remaining, baskets.array_limit)
        )
    required_count = min_count - zeroifnull(array_size("consulted"))
    suffixes = items.select("item", required_count.alias("needed")).join_onto(
        suffixes, ["item"]
    )
    pairs = _count_pairs(suffixes, hot_items)
    pairs = _join_pair_items(
        pairs if items.broadcastable else materialize(pairs), items
    )

    # Any shared basket not yet counted for a pair is in the probe list with the lower first entry.
    list_a = col("consulted_a")
    list_b = col("consulted_b")
    should_probe_b = list_a[0] <= list_b[0]
    max_matches = least(
        *(zeroifnull(array_size(column)) for column in (list_a, list_b))
    )
    output_cols = [*_PAIR_COLUMNS, "shared", "count_a", "count_b"]
    candidates = materialize(
        pairs.filter(col("shared") + max_matches >= min_count).select(
            *output_cols,
            when(should_probe_b, list_a).when(~should_probe_b, list_b).alias("places"),
            when(should_probe_b, col("item_b")).otherwise(col("item_a")).alias("item"),
        )
    )
    probes = candidates.withColumn("place", explode("places"))
    membership = large.select("*", lit(True).alias("held"))
    probe_results = membership.join_onto(probes, ["item", "place"], "left")
    probed = probe_results.groupBy(*output_cols).agg(F.count("held").alias("found"))
    probed = probed.withColumn("shared", col("shared") + col("found")).select(
        output_cols
    )
    unprobed = candidates.filter(col("places").isNull()).select(output_cols)
    return unprobed.union(probed.filter(col("shared") >= min_count))


def _join_pair_items(pairs: DataFrame, items: Lookup) -> DataFrame:
    for side in "ab":
        renamed = (col(name).alias(f"{name}_{side}") for name in items.rows.columns)
        pairs = items.select(*renamed).join_onto(pairs, [f"item_{side}"])
    return pairs


def _is_large_basket() -> Column:
    return col("lone_item").isNotNull()


def _compute_basket_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("basket").agg(F.count("*").alias("size"))


def _explode_items(parts: DataFrame) -> DataFrame:
    return parts.select("basket", explode("items").alias("item"))


def _collect_sorted_items(rows: DataFrame, *keys: str) -> DataFrame:
    groups = repartition_for_fan_out(rows, *keys).groupBy(*keys)
    return groups.agg(sort_array(collect_list("item")).alias("items"))


def _find_frequent_items(baskets: Baskets, min_count: int) -> Lookup:
    """Return each frequent `item` with its basket `count`."""
    return Lookup.of(
        baskets.rows().groupBy("item").count().filter(col("count") >= min_count)
    )


def _explode_with_suffixes(arrays: DataFrame) -> DataFrame:
    """Explode sorted `items` into one row per `item` with its suffix, omitting the last item."""
    exploded = arrays.select("*", posexplode("items").alias("position", "item"))
    suffix = F.slice("items", col("position") + 2, F.size("items"))
    has_suffix = col("position") + 1 < F.size("items")
    return exploded.filter(has_suffix).withColumn("items", suffix).drop("position")


def _explode_with_suffix_chunks(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Like `_explode_with_suffixes`, but split the `items` of large baskets into chunks."""
    chunk = pmod(xxhash64("item"), ceil(col("size") / chunk_size))
    bucketed = (
        Lookup.of(_compute_basket_sizes(rows))
        .join_onto(rows, ["basket"])
        .withColumn("chunk", chunk)
    )
    chunks = Lookup.of(_collect_sorted_items(bucketed, "basket", "chunk").drop("chunk"))
    joined = chunks.join_onto(
        repartition_for_fan_out(rows, "basket", "item"), ["basket"]
    )
    return joined.withColumn(
        "items", F.filter("items", lambda other: other > col("item"))
    )


def _count_pairs(suffixes: DataFrame, hot_items: list) -> DataFrame:
    """Count pairs, keeping those with `shared` >= `needed`. Hot items are salted across tasks."""
    is_hot = col("item_a").isin(hot_items)
    is_frequent = col("shared") >= col("needed")
    salt = when(is_hot, pmod(F.hash("basket"), lit(get_shuffle_partitions(suffixes))))
    salted = suffixes.withColumnRenamed("item", "item_a").select(
        "item_a", "items", "needed", F.hash("item_a", salt).alias("salted_key")
    )
    return (
        repartition_for_fan_out(salted, "salted_key")
        .withColumn("item_b", explode("items"))
        .groupBy("salted_key", *_PAIR_COLUMNS, "needed")
        .agg(F.count("*").alias("shared"))
        .filter(is_frequent | is_hot)
        .groupBy(*_PAIR_COLUMNS, "needed")
        .agg(F.sum("shared").alias("shared"))
        .filter(is_frequent)
        .drop("needed")
    )


def _find_large_basket_extensions(rows: DataFrame, pairs: Lookup) -> DataFrame:
    """Return each item of a large basket as a `prefix`, with the basket's `items` extending it."""
    candidates = pairs.join_onto(
        rows.select("basket", array("item").alias("prefix")), ["prefix"]
    )
    candidates = candidates.select(
        "basket", "prefix", explode("next.item").alias("item")
    )
    matched = Lookup.of(rows).join_onto(candidates, ["basket", "item"], "left_semi")
    return materialize(_collect_sorted_items(matched, "basket", "prefix"))


def _prune_infrequent_items(occurrences: DataFrame, extensions: Lookup) -> DataFrame:
    """Keep only the `items` that are frequent extensions of the `prefix`."""
    frequent_items = array_intersect("items", "next.item").alias("items")
    return extensions.join_onto(occurrences, ["prefix"]).select(
        "basket", "prefix", frequent_items
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Extend `prefix` with each of the `items` except the last, keeping that item's suffix."""
    extended_prefix = array_append("prefix", col("item")).alias("prefix")
    return _explode_with_suffixes(occurrences).select(
        "basket", extended_prefix, "items"
    )


def _find_frequent_extensions(occurrences: DataFrame, min_count: int) -> Lookup:
    """Find the `next` items that co-occur with each `prefix` in at least `min_count` baskets."""
    return _group_by_prefix(
        occurrences.select("prefix", explode("items").alias("item"))
        .groupBy("prefix", "item")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= min_count)
    )


def _group_by_prefix(extensions: DataFrame) -> Lookup:
    next_items = collect_list(struct("item", "shared")).alias("next")
    return Lookup.of(extensions.groupBy("prefix").agg(next_items))
