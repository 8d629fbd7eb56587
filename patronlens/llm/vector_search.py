"""Approximate nearest neighbors by cosine similarity, using query-aware LSH (Huang et al., 2015).

Unit vectors are projected onto random directions, and each projection is stored as a sorted array.
A vector collides with a query on a projection if it lies in the window centered on the query.
Candidates with enough collisions are verified exactly. Virtual rehashing widens the windows, without
rebuilding the index, until the search radius covers the nearest vectors verified so far.

Vectors are hash-partitioned by id into shards of bounded size, and queries are replicated to every
shard in blocks of bounded size. Task size therefore does not grow with the data, and duplicate
vectors cause no skew.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist, median

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from patronlens.operators.execution import repartition_for_fan_out
from patronlens.operators.ranking import top_per_key
from patronlens.workspace import materialize

# Window half-width in radii. Around this value, collision counts best separate near and far vectors.
_HALF_WIDTH = 1.5
_MIN_RADIUS = 0.05
_RADIUS_HISTORY_SIZE = 9
_MIN_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class CollisionIndex:
    """Configuration of the LSH index.

    Each true neighbor is missed with probability at most `miss_rate`, regardless of the data. More
    `projections` leave fewer candidates to verify. A task holds about `shard_rows` vectors and
    `block_rows` queries.
    """

    projections: int = 192
    miss_rate: float = 0.03
    shard_rows: int = 8192
    block_rows: int = 2048
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the highest threshold that misses at most `miss_rate` of in-radius vectors."""
        n = self.projections
        p = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        counts = np.arange(n + 1)
        log_binomials = np.array([math.log(math.comb(n, count)) for count in counts])
        pmf = np.exp(log_binomials + counts * np.log(p) + (n - counts) * np.log1p(-p))
        return min(int(np.searchsorted(np.cumsum(pmf), self.miss_rate)), n)


def nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    index: CollisionIndex = CollisionIndex(),
) -> DataFrame:
    """Find each query's `count` nearest `vectors`, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. `score` is the
    exact cosine similarity in double precision, `rank` starts at 1, and ties go to the smaller
    `vec_id`. A query's candidates are the vectors with the same dimension and a different id; if
    there are fewer than `count`, all are returned. Rows are dropped if the id is null or the vector
    is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    vector that sorts first. If either input is empty, so is the result.
    """
    queries = materialize(_get_valid_vectors(queries))
    vectors = materialize(_get_valid_vectors(vectors))
    block_count = max(math.ceil(queries.count() / index.block_rows), 1)
    shard_count = max(math.ceil(vectors.count() / index.shard_rows), 1)

    def hash_to_bucket(bucket_count: int) -> Column:
        return pmod(xxhash64("vec_id"), bucket_count).cast("int")

    def explode_bucket_ids(bucket_count: int) -> Column:
        return explode(sequence(lit(0), lit(bucket_count - 1)))

    vector_rows = vectors.withColumns(
        {"asks": lit(False), "shard": hash_to_bucket(shard_count)}
    )
    query_rows = queries.withColumns(
        {"asks": lit(True), "block": hash_to_bucket(block_count)}
    )
    tiles = vector_rows.withColumn(
        "block", explode_bucket_ids(block_count)
    ).unionByName(query_rows.withColumn("shard", explode_bucket_ids(shard_count)))
    tile_keys = ["shard", "block", "dimension"]
    candidates = (
        repartition_for_fan_out(
            tiles.withColumn("dimension", size("embedding")), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, count, index),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    order = [desc("score"), "vec_id"]
    neighbors = top_per_key(
        candidates, count, keys=["query_id"], order=order, rank="rank"
    )
    return neighbors.select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _search_tile(tile: pa.Table, count: int, index: CollisionIndex) -> pa.Table:
    tile = tile.sort_by("vec_id")
    query_rows = tile.filter(tile["asks"])
    vector_rows = tile.filter(pc.invert(tile["asks"]))
    neighbors = []
    if len(query_rows) and len(vector_rows):
        neighbors = list(
            Shard(Vectors.of(vector_rows), index).search(Vectors.of(query_rows), count)
        )
    neighbors = np.array(
        neighbors, [("query_id", np.int64), ("vec_id", np.int64), ("score", float)]
    )
    return pa.table({name: neighbors[name] for name in neighbors.dtype.names})


@dataclass(frozen=True)
class Vectors:
    """Vectors of the same dimension, stored as the rows of a matrix."""

    ids: np.ndarray
    components: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Build from an Arrow table, scaling each vector by a power of two.

        The scaling is exact and prevents overflow when the components are squared.
        """
        flat_values = pc.list_flatten(table["embedding"]).to_numpy()
        components = flat_values.astype(float).reshape(len(table), -1)
        _, exponents = np.frexp(np.abs(components).max(1, keepdims=True))
        components = np.ldexp(components, -exponents)
        return cls(
            table["vec_id"].to_numpy(), components, np.linalg.norm(components, axis=1)
        )

    def projected(self, directions: np.ndarray) -> np.ndarray:
        """Project the unit vectors onto `directions`, giving shape (directions, vectors)."""
        return directions @ self.components.T / self.norms


class Shard:
    """The sorted projections of one shard. `verified` counts the exact cosines computed so far."""

    def __init__(self, vectors: Vectors, index: CollisionIndex):
        self.vectors = vectors
        self.threshold = index.collision_threshold()
        self.verified = 0
        shape = (index.projections, vectors.components.shape[1])
        self.lines = np.random.default_rng(index.seed).standard_normal(shape)
        projections = vectors.projected(self.lines)
        order = np.argsort(projections)
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(vectors.ids)))
        np.put_along_axis(self.ranks, order, np.arange(len(vectors.ids)), axis=1)
        # Shift the sorted arrays into disjoint ranges and concatenate, so one search covers them all.
        self.extent = np.abs(projections).max() + 1
        self.shifts = 3 * self.extent * np.arange(index.projections)
        self.sorted = (
            np.take_along_axis(projections, order, 1) + self.shifts[:, None]
        ).ravel()

    def search(self, queries: Vectors, count: int) -> Iterator[tuple[int, int, float]]:
        """Yield (query id, vector id, cosine similarity) for each query's top `count` neighbors.

        Queries tend to need similar radii, so each starts from the median of the recent ones.
        """
        recent_radii = deque([_MIN_RADIUS], maxlen=_RADIUS_HISTORY_SIZE)
        for query_idx, centers in enumerate(queries.projected(self.lines).T):
            is_unverified = self.vectors.ids != queries.ids[query_idx]
            ids, scores, radius = (
                np.zeros(0, np.int64),
                np.zeros(0),
                median(recent_radii),
            )
            while is_unverified.any():
                collisions = self._collisions(centers, radius)
                candidates = np.flatnonzero(
                    is_unverified & (collisions >= self.threshold)
                )
                is_unverified[candidates] = False
                ids = np.concatenate([ids, self.vectors.ids[candidates]])
                scores = np.concatenate(
                    [scores, self._cosines(candidates, queries, query_idx)]
                )
                top_k = np.lexsort((ids, -scores))[:count]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) < count:
                    radius *= self._growth(collisions[is_unverified], count - len(ids))
                elif (kth_distance := math.sqrt(max(2 - 2 * scores[-1], 0))) > radius:
                    radius = kth_distance
                else:
                    recent_radii.append(max(kth_distance, _MIN_RADIUS))
                    break
            yield from (
                (queries.ids[query_idx], *neighbor) for neighbor in zip(ids, scores)
            )

    def _collisions(self, centers: np.ndarray, radius: float) -> np.ndarray:
        """Count the projections on which each vector lies in the window around `centers`."""
        bounds = centers + _HALF_WIDTH * radius * np.array([[-1], [1]])
        positions = np.searchsorted(
            self.sorted, bounds.clip(-self.extent, self.extent) + self.shifts
        )
        starts, ends = positions - len(self.vectors.ids) * np.arange(len(centers))
        # Ranks are unsigned, so one below the window's start wraps around to a large offset.
        offsets = self.ranks - starts.astype(self.ranks.dtype)[:, None]
        in_window = offsets < (ends - starts).astype(self.ranks.dtype)[:, None]
        return in_window.view(np.uint8).sum(0, dtype=np.min_scalar_type(len(centers)))

    def _growth(self, collisions: np.ndarray, missing_count: int) -> float:
        """Estimate the radius multiplier needed to get about `missing_count` more candidates."""

        def estimate_half_width(count: float) -> float:
            return NormalDist().inv_cdf(0.5 + (count + 0.5) / (2 * len(self.lines) + 2))

        kth_largest = np.sort(collisions, kind="stable")[-missing_count:].min(
            initial=self.threshold
        )
        return max(
            estimate_half_width(self.threshold)
            / estimate_half_width(float(kth_largest)),
            _MIN_GROWTH_FACTOR,
        )

    def _cosines(
        self, rows: np.ndarray, queries: Vectors, query_idx: int
    ) -> np.ndarray:
        self.verified += len(rows)
        # Sum row by row so that identical vectors get exactly the same score in every shard.
        dot_products = (
            self.vectors.components[rows] * queries.components[query_idx]
        ).sum(1)
        return dot_products / (self.vectors.norms[rows] * queries.norms[query_idx])
