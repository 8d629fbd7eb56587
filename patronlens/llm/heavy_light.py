"""Generate set-similarity candidates with a size-aware heavy-light join (Deng, Tao and Li, 2018).

With shingles sorted by ascending frequency, two similar sets share at least one shingle in their
short prefixes, and two if the prefixes are extended by one. Light sets (up to a size boundary)
enumerate the shingle pairs in their prefix. This is quadratic in prefix length, but produces few
false positives. Heavy sets scan the inverted list of each prefix shingle, which is linear in the
number of sets on those lists. The boundary is chosen to minimize the combined cost.

The output is candidate groups rather than pairs: any two similar sets share at least one group.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronlens.llm.shingles import Similarity
from patronlens.operators.skew import HotKeys
from patronlens.workspace import materialize

# Each enumerated pair shuffles one row, which costs about as much as scanning this many entries.
_ENTRIES_PER_ROW = 32
_SIZE_CLASSES_PER_DOUBLING = 4


def candidate_groups(
    sets: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    """Return candidate group memberships as rows of `group`, `node` and `size`.

    `sets` must be materialized and have `node`, `size` and `shingles`. `boundary` is the maximum
    size of a light set. If None, it is chosen by estimated cost.
    """
    prefixes = materialize(shared_prefixes(sets, similarity))
    boundary = choose_size_boundary(prefixes) if boundary is None else boundary
    signatures = _generate_signatures(prefixes, similarity, boundary)

    # Merge inverted lists with the same smallest set, so each set belongs to only a few groups.
    smallest_set = min_by("node", shiftleft("size", 31) + pmod(F.hash("node"), 2**31))
    list_stats = signatures.groupBy("signature").agg(
        count("*").alias("count"),
        F.max("probes").alias("probed"),
        smallest_set.alias("group"),
        F.min("size").alias("least_size"),
    )
    list_stats = materialize(list_stats.filter(col("probed") & (col("count") > 1)))
    entries = HotKeys.of(list_stats, ["signature"], "count").join(
        signatures, list_stats
    )
    is_candidate = similarity.is_reached(col("reach"), col("size"), col("least_size"))
    return entries.filter(is_candidate).select("group", "node", "size").distinct()


def shared_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's extended `prefix`, excluding shingles unique to that set.

    Entries are structs of 1-based `position`, `shingle`, and the `count` of sets containing it.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    with_counts = HotKeys.of(shared_shingles, ["shingle"], "count").join(
        postings, shared_shingles
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    position = col("size") + 1 - row_number().over(frequency_window)
    entries = sort_array(collect_list(struct("position", "shingle", "count")))
    return (
        with_counts.withColumn("position", position)
        .filter(col("position") <= _prefix_length(similarity) + 1)
        .groupBy("node", "size")
        .agg(entries.alias("prefix"))
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the light-set size limit that minimizes estimated cost, aggregated by size class."""
    length = F.size("prefix").cast("double")
    # Overlapping shingles have nearly identical lists, and a set on several is scanned only once.
    scanned_entries = array_max("prefix.count")
    extra_light_cost = length * (length - 1) / 2 - (
        length + scanned_entries / _ENTRIES_PER_ROW
    )
    size_classes = prefixes.groupBy(
        floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    ).agg(F.max("size").alias("largest"), F.sum(extra_light_cost).alias("extra"))
    size_classes = sorted(size_classes.collect())
    costs = accumulate((size_class.extra for size_class in size_classes), initial=0)
    return min(zip(costs, [0, *(size_class.largest for size_class in size_classes)]))[1]


def _prefix_length(similarity: Similarity) -> Column:
    return col("size") - similarity.least_overlap(col("size")) + 1


def _generate_signatures(
    prefixes: DataFrame, similarity: Similarity, boundary: int
) -> DataFrame:
    """Generate each set's inverted list entries, keyed by `signature`.

    `reach` is an upper bound on the overlap with a set whose first common shingles are the
    signature. Light sets are added to single-shingle lists only so that heavy sets can find them,
    so `probes` is false for those entries.
    """
    size = col("size")
    # Tiny sets can match on a single shingle, in which case they share no shingle pair.
    max_tiny_size = 100 // similarity.percent
    is_heavy = (size > boundary) | (size <= max_tiny_size)
    can_match_heavy = (100 * size > similarity.percent * boundary) | (
        similarity.percent * size <= 100 * max_tiny_size
    )
    is_in_short_prefix = col("entry.position") <= _prefix_length(similarity)
    # A signature is a single shingle (null partner) or a shingle paired with an earlier one.
    null_partner = array_repeat(
        lit(None), (can_match_heavy & is_in_short_prefix).cast("int")
    )
    earlier_shingles = F.slice("prefix", 1, when(is_heavy, 0).otherwise(col("index")))[
        "shingle"
    ]
    is_pair = col("partner").isNotNull()
    return (
        prefixes.select("*", posexplode("prefix").alias("index", "entry"))
        .withColumn("partner", explode(concat(null_partner, earlier_shingles)))
        .select(
            xxhash64("partner", "entry.shingle").alias("signature"),
            "node",
            "size",
            (size - col("entry.position") + 1 + is_pair.cast("int")).alias("reach"),
            (is_heavy | is_pair).alias("probes"),
        )
    )
