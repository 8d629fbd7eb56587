"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the first node among itself and its neighbors in a
pseudo-random order. The graph shrinks by a constant fraction each time, so even a long chain takes
only O(log n) iterations, and no component is ever collected in one place. The first iteration uses
the nodes' natural order, which immediately contracts any star centered on its minimum node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from patronlens.operators.joins import Lookup
from patronlens.workspace import materialize, materialize_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` and `component_size`.

    `edges` is a two-column undirected edge list. A component's ID is its minimum node.
    """
    edges = edges.toDF("a", "b")
    mappings = []
    for seed in count():
        edges = materialize_step(edges, seed)
        if mappings and edges.isEmpty():
            break
        mappings.append(Lookup.of(_find_merge_targets(edges, seed)))
        for side in "ab":
            edges = _relabel_nodes(edges, side, mappings[-1])
        edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        edges = edges.filter(col("a") != col("b")).distinct()

    nodes = mappings[0].rows
    for mapping in mappings[1:]:
        nodes = _relabel_nodes(nodes, "target", mapping)
        if mapping is mappings[-1] or not mapping.broadcastable:
            nodes = materialize(nodes)
    components = nodes.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return Lookup.of(components).join_onto(nodes, ["target"]).drop("target")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {side: xxhash64(lit(seed), side) if seed else col(side) for side in "ab"}
    min_rank_node = when(ranks["a"] <= ranks["b"], col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_rank_node, least(*ranks.values())).alias("target"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmapped nodes unchanged."""
    renamed = mapping.select(col("node").alias(column), col("target").alias("_merged"))
    joined = renamed.join_onto(df, [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
