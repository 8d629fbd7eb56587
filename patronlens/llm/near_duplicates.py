"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

The result is exact, barring 64-bit hash collisions. The pipeline has four steps, none of which
drops a link (a pair that meets the similarity threshold):

1. Deduplicate identical shingle sets into one node, so exact duplicates add no extra work.
2. Prune sets that provably have too many unique shingles to meet the threshold.
3. Join the remaining sets into candidate groups (`heavy_light`).
4. Verify the candidates and compute connected components (`linking`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patronlens.llm.corpus import select_id_and_text, text_digest
from patronlens.llm.heavy_light import candidate_groups
from patronlens.llm.link_counts import link_counts
from patronlens.llm.linking import find_similarity_components
from patronlens.llm.shingles import Similarity, shingle_set
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import top_per_key
from patronlens.workspace import materialize

# Multiplier on the minimum fraction of the hash space that must be scanned to prune a fully unique
# set. Lower values leave more sets for the join but do not change the result.
_PRUNING_MARGIN = 1.5


def duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    boundary: int | None = None,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id`, `group_key` and `text_digest` for every input
    row, including duplicate rows.

    `component_id` is the minimum `doc_id` in the document's connected component. Null ids are
    ignored, so it is null only if all ids in the component are. `group_key` distinguishes groups
    even when ids are duplicated or null. A text that is null or has no words has no links and a
    null `group_key`.

    `count_links` adds `n_links`, the exact number of other rows directly linked to each row,
    including its exact duplicates. Unlike grouping alone, this is quadratic in the number of
    distinct near duplicates in a group.

    `boundary` overrides the split between light and heavy sets, and `block_shingles` sets the tile
    size per task. Neither changes the result.
    """
    texts = select_id_and_text(documents).withColumn("text_digest", text_digest())
    set_summary = shingle_set(col("text"), similarity.words, lambda hashes: hashes[:0])
    members = materialize(
        texts.withColumn("set", set_summary).select(
            "doc_id", "text_digest", "set.size", "set.digest"
        )
    )
    nodes = materialize(
        _build_nodes(
            members, _unique_shingle_lower_bounds(texts, similarity), similarity
        )
    )

    linkable_lookup = Lookup.of(nodes.filter("linkable").select("text_digest", "node"))
    node_texts = (
        linkable_lookup.join_onto(texts, ["text_digest"])
        .select("node", "text")
        .distinct()
    )
    sets = node_texts.withColumn("set", shingle_set(col("text"), similarity.words))
    sets = materialize(sets.select("node", "set.size", "set.shingles"))
    groups = candidate_groups(sets, similarity, boundary)
    components = find_similarity_components(groups, sets, similarity, block_shingles)

    labels = _component_labels_by_digest(nodes, components)
    optional_cols = []
    if count_links:
        weighted_sets = sets.join(nodes.select("node", "copies"), "node")
        counts = link_counts(groups, weighted_sets, similarity, block_shingles)
        labels = labels.join(_link_counts_by_digest(nodes, counts), "digest")
        optional_cols.append(zeroifnull("n_links").alias("n_links"))

    labeled_members = Lookup.of(labels).join_onto(members, ["digest"], "left")
    return labeled_members.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first_id", "doc_id").alias("component_id"),
        when(col("size") > 0, coalesce("group_key", "digest")).alias("group_key"),
        "text_digest",
        *optional_cols,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate `documents` to one row per group from `duplicate_groups`, keeping all columns.

    Keeps the row with the lowest `doc_id` (nulls last), breaking ties by row content. Texts that
    are null or have no words belong to no group and are always kept.
    """
    members = duplicate_groups(documents, similarity).filter(
        col("group_key").isNotNull()
    )
    members = materialize(members.select("group_key", "doc_id", "text_digest"))
    canonical_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "text_digest"))
    groups = members.groupBy("group_key").agg(
        canonical_doc.alias("keeper"), count("*").alias("count")
    )
    duplicates = Lookup.of(groups.filter(col("count") > 1)).join_onto(
        members, ["group_key"]
    )
    canonical_lookup = Lookup.of(duplicates.select("text_digest", "keeper").distinct())

    rows = documents.select(
        struct("*").alias("row"), text_digest().alias("text_digest")
    )
    rows = canonical_lookup.join_onto(rows, ["text_digest"], "left")
    canonical_rows = rows.filter(
        (col("text_digest") == col("keeper.text_digest"))
        & col("row.doc_id").eqNullSafe(col("keeper.doc_id"))
    )
    tiebreakers = [xxhash64(col("row").cast("string"))]
    deduplicated = top_per_key(
        canonical_rows, 1, keys=["text_digest"], order=tiebreakers, rank="copy"
    )
    return (
        rows.filter(col("keeper").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _unique_shingle_lower_bounds(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a lower bound (`count`) on the shingles unique to each set, keyed by `owner` hash.

    The bound is guaranteed because every shingle in one hash range is checked in all documents.
    """
    hash_fraction = min(_PRUNING_MARGIN * (100 - similarity.percent) / 100, 1)
    max_hash = (hash_fraction - 0.5) * 2**64
    sampled_set = shingle_set(
        col("text"), similarity.words, lambda hashes: hashes[hashes <= max_hash]
    )
    postings = texts.select(sampled_set.alias("set")).select(
        xxhash64("set.digest").alias("owner"),
        explode_outer("set.shingles").alias("shingle"),
    )
    shingle_owners = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_shingles = shingle_owners.filter(col("owner") == col("last_owner"))
    return unique_shingles.groupBy("owner").agg(count("shingle").alias("count"))


def _build_nodes(
    members: DataFrame, unique_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build one `node` per distinct shingle set that is `linkable` or shared by several documents."""
    size = col("size")
    distinct_sets = (
        members.filter(size > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("text_digest").alias("text_digest"),
            count("*").alias("copies"),
        )
    )
    set_stats = distinct_sets.withColumn("owner", xxhash64("digest")).join(
        unique_counts, "owner", "left"
    )
    is_linkable = size - zeroifnull("count") >= similarity.least_overlap(size)
    return set_stats.filter(is_linkable | (col("copies") > 1)).select(
        monotonically_increasing_id().alias("node"),
        is_linkable.alias("linkable"),
        "digest",
        "first_id",
        "text_digest",
        "copies",
    )


def _link_counts_by_digest(nodes: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the per-document link count (`n_links`) for each node's `digest`."""
    n_links = col("copies") - 1 + zeroifnull("linked_copies")
    return nodes.join(counts, "node", "left").select("digest", n_links.alias("n_links"))


def _component_labels_by_digest(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each node's `digest` to the `first_id` and `group_key` of its connected component."""
    assignments = nodes.join(components, "node", "left")
    assignments = materialize(
        assignments.select(
            "digest", "first_id", coalesce("component", "node").alias("component")
        )
    )
    labels = assignments.groupBy("component").agg(
        F.min("first_id").alias("first_id"), F.min("digest").alias("group_key")
    )
    return (
        Lookup.of(labels)
        .join_onto(assignments.drop("first_id"), ["component"])
        .drop("component")
    )
